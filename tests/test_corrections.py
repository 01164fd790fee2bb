"""Rows taken out of written loads, files that replace their earlier version, and lines that do not fit their types."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeload.functions.types import spark_type
from lakeload.operators.targets import write_loads
from lakeload.plans.staging_reports import quarantine_conflicts
from lakeload.plans.typed_tables import load_typed, load_typed_tables, typed

LOADS = [("20240201000000", 1), ("20240301000000", 2), ("20240401000000", 3)]


@pytest.fixture
def accounts(spark, tmp_path):
    """Made-up account rows: two loads, the second of them with one account only."""
    rows = [(" ac1", "x", *LOADS[0]), ("AC1", "y", *LOADS[0]), ("AC2", "z", *LOADS[0]), ("AC2", "z", *LOADS[0]), (None, "n", *LOADS[0]), ("", "b", *LOADS[0]), ("Ac1 ", "w", *LOADS[1])]
    df = spark.createDataFrame(rows, "acct_no string, v string, delta_end_dt string, curr_batch_id bigint")
    target = f"file:{tmp_path}/accounts"
    write_loads(df, target, "s", LOADS[:2])
    return target, df.select("acct_no", "v").schema


@pytest.mark.parametrize(
    "name,good,bad",
    [
        ("date", ["2024-02-29", " 2024-01-01 "], ["2023-02-29", "2024-1-1", "2024-01-01 00:00:00", "x"]),
        ("timestamp", ["2024-03-31 02:30:00", "2024-01-01 00:00:00.123456"], ["2024-01-01 24:00:00", "2024-01-01T00:00:00", "2024-01-01 00:00:00.1234567", "2024-01-01"]),
        ("boolean", ["true", "false "], ["TRUE", "1", "t"]),
        ("bigint", ["-9223372036854775808", "007"], ["9223372036854775808", "1.0", "+1", "1e3", "-", "1\n"]),
        ("double", ["-1.50", "3"], ["1e3", "NaN", ".5", "1.", "1,000", "9" * 400]),
        ("decimal(18,2)", ["9999999999999999.99", "-0.5"], ["10000000000000000", "1.234", "N/A"]),
    ],
)
def test_texts_that_fit_a_type(spark, name, good, bad):
    value, unfit = typed(F.col("x"), spark_type(name))
    rows = spark.createDataFrame([(x,) for x in [*good, *bad, None, "", "  "]], "x string").select("x", value.isNull().alias("none"), unfit.alias("unfit")).collect()
    assert [r.x for r in rows if r.unfit] == bad
    assert [r.x for r in rows if not r.none] == good


def test_lines_that_do_not_fit_are_set_aside_whole(spark, tmp_path):
    # Made-up lines: one sound under a reordered header, one with two faults, one too long, one too short.
    lines = [(1, ["N", " id "], ["5", "a"]), (1, ["id", "n", "d"], ["b", "x", "y"]), (2, ["id", "n"], ["c", "1", "2"]), (2, ["id", "n"], ["d"])]
    df = spark.createDataFrame(lines, "file_id bigint, columns array<string>, fields array<string>")
    types = {"id": spark_type("string"), "n": spark_type("bigint"), "d": spark_type("date")}
    for whole, loaded in ((True, [("a", 5, None)]), (False, [("a", 5, None), ("c", 1, None), ("d", None, None)])):
        target, aside = f"file:{tmp_path}/{whole}", f"file:{tmp_path}/{whole}-aside"
        load_typed(df, types, target, aside, whole)
        assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == loaded
        reasons = sorted((r.file_id, r.reason) for r in spark.read.parquet(aside).collect())
        assert reasons == [(1, "n, d"), *([(2, "field count")] * 2 if whole else [])]


def test_a_typed_load_counts_while_it_writes(spark, tmp_path):
    # Made-up lines; the last one, with a faulty number, is only in the second load. Null fields and headers are odd lines.
    lines = [(1, ["id", "n"], ["a", "1"]), (1, ["id", "n"], ["", "2.5"]), (1, ["id", "n"], [None, " "]), (1, None, ["b"]), (1, ["id", "n"], None), (1, ["id", "n"], ["c", "x"])]
    types = {"id": spark_type("string"), "n": spark_type("double"), "a.b": spark_type("bigint")}
    for n, reads, unfit in ((5, 1, 0), (6, 2, 1)):
        made = spark.sparkContext.accumulator(0)
        seen = F.udf(lambda k: made.add(1) or k, "bigint")
        df = spark.createDataFrame(lines[:n], "file_id bigint, columns array<string>, fields array<string>").where(seen("file_id") == 1)
        target, aside = f"file:{tmp_path}/{n}", f"file:{tmp_path}/{n}-aside"
        counts = load_typed(df, types, target, aside, True)
        assert {name: tuple(c) for name, c in counts.items()} == {"id": (1, 0, None), "n": (2, unfit, 3.5), "a.b": (0, 0, None)}
        assert made.value == reads * n  # lines are read again only to set some aside
        assert spark.read.parquet(target).count() == 3 and spark.read.parquet(aside).count() == unfit
        assert spark.read.parquet(aside).columns == ["file_id", "columns", "fields", "unfit", "reason"]


def test_folders_with_several_headers_are_quarantined(spark, tmp_path):
    rows = [("t", "d1", 1, ["a", "b"]), ("t", "d1", 2, ["b", "a"]), ("t", "d2", 3, ["a", "b"]), ("t", None, 4, ["a"]), ("t", None, 5, ["A"]), ("u", "d1", 6, ["a"])]
    files = spark.createDataFrame(rows, "source_table string, folder string, file_id bigint, columns array<string>").withColumn("path", F.col("file_id").cast("string"))
    report = quarantine_conflicts(files, f"file:{tmp_path}/q").collect()
    assert sorted((r.folder or "", r.n_files, r.n_headers) for r in report) == [("", 2, 2), ("d1", 2, 2)]
    assert sorted(r.file_id for r in spark.read.parquet(f"file:{tmp_path}/q").collect()) == [1, 2, 4, 5]


def test_totals_of_large_keys_pass_64_bits(spark, tmp_path):
    # A made-up source of one file, whose two keys are each near the largest bigint.
    tables = {
        "containers": ("container_key string, role string, root_path string", [("c", "target", "out")]),
        "load_specs": ("spec_id bigint, container_key string, source_table string, target_table string, format string", [(1, "c", "t", "fact", "orc")]),
        "source_columns": ("column_id bigint, spec_id bigint, position int, column_name string, data_type string", [(1, 1, 1, "id", "bigint")]),
        "staged_files": (
            "file_id bigint, container_key string, source_table string, path string, file_name string, length bigint, mtime timestamp, columns array<string>",
            [(1, "c", "t", "t/a.orc", "a.orc", 1, datetime(2024, 1, 1), ["id"])],
        ),
        "staged_records": ("file_id bigint, fields array<string>", [(1, ["9000000000000000000"]), (1, ["8000000000000000000"])]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r)[3:] for r in load_typed_tables(spark, str(tmp_path)).collect()] == [(2, 0, 1.7e19)]
