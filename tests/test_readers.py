"""Readers on small files written by the tests, including the awkward cases staged data has."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeload.functions.types import SchemaConflict
from lakeload.operators.schema import union_by_name
from lakeload.sources.discovery import SourceNotFound, file_inventory
from lakeload.sources.readers import FileGroup, merged_schema, scan_by_format, scan_csv, scan_files


def _write(path: str, text: str | bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8") if isinstance(text, str) else text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="lakeload-readers-")


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_csv_reads_each_file_by_its_own_header(spark, folder):
    # Made-up account rows; the second file lists its columns in another order, case and padding.
    a = _write(f"{folder}/t/d1/a.csv", 'id,name\n1,"x, with comma"\n2,"line\nbreak"\n')
    b = _write(f"{folder}/t/d2/b.csv", ' NAME ,ID\n"q""uote",3\n,4\n')
    df = scan_csv(spark, [a, b])
    assert sorted(df.columns) == ["id", "name"]
    assert _rows(df, "id", "name") == [("1", "x, with comma"), ("2", "line\nbreak"), ("3", 'q"uote'), ("4", None)]


def test_csv_short_lines_read_null_and_extra_fields_drop(spark, folder):
    a = _write(f"{folder}/t/d1/a.csv", "a,b,c\n1,2\n3,4,5,6\n")
    assert _rows(scan_csv(spark, [a]), "a", "b", "c") == [("1", "2", None), ("3", "4", "5")]


def test_csv_header_only_file_has_no_rows(spark, folder):
    a = _write(f"{folder}/t/d1/a.csv", "a,b\n")
    b = _write(f"{folder}/t/d1/b.csv", "a,b\n1,2\n")
    assert _rows(scan_csv(spark, [a, b]), "a", "b") == [("1", "2")]


def test_repeated_lines_are_kept(spark, folder):
    a = _write(f"{folder}/t/d1/a.csv", "a\n1\n1\n")
    b = _write(f"{folder}/t/d2/b.csv", "a\n1\n")
    assert scan_csv(spark, [a, b]).count() == 3


def test_parquet_widens_int_and_makes_text_from_int_and_string(spark, folder):
    p1 = f"{folder}/t/d1/a.parquet"
    p2 = f"{folder}/t/d2/b.parquet"
    os.makedirs(os.path.dirname(p1))
    os.makedirs(os.path.dirname(p2))
    pq.write_table(pa.table({"k": pa.array([1], pa.int32()), "code": pa.array([7], pa.int32())}), p1)
    pq.write_table(pa.table({"code": pa.array(["07"]), "K": pa.array([2**40], pa.int64())}), p2)
    df = scan_by_format(spark, "Parquet", [p1, p2])
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields) == {"k": "bigint", "code": "string"}
    assert _rows(df, "k", "code") == [(1, "7"), (2**40, "07")]


def test_unmergeable_types_fail(spark, folder):
    p1 = f"{folder}/t/d1/a.parquet"
    p2 = f"{folder}/t/d2/b.parquet"
    os.makedirs(os.path.dirname(p1))
    os.makedirs(os.path.dirname(p2))
    pq.write_table(pa.table({"x": pa.array([1.5])}), p1)
    pq.write_table(pa.table({"x": pa.array([True])}), p2)
    with pytest.raises(SchemaConflict):
        scan_by_format(spark, "parquet", [p1, p2])


def test_json_integer_widens_and_declared_timestamp_parses_in_utc(spark, folder):
    from pyspark.sql import types as T

    a = _write(f"{folder}/t/d1/a.json", json.dumps({"n": 1, "ts": "2024-01-05 10:00:00.123456"}) + "\n")
    b = _write(f"{folder}/t/d2/b.json", json.dumps({"ts": None, "n": 2**40}) + "\n")
    declared = T.StructType([T.StructField("ts", T.TimestampType())])
    df = scan_by_format(spark, "JSON", [a, b], declared)
    got = sorted((r.n, r.us) for r in df.selectExpr("n", "unix_micros(ts) AS us").collect())
    assert got == [(1, 1704448800123456), (2**40, None)]


def test_text_lines_exactly(spark, folder):
    a = _write(f"{folder}/t/d1/a.txt", "FEE|A|1.00\n\nFEE|B|2.00\n")
    assert sorted(r.value for r in scan_by_format(spark, "text", [a]).collect()) == ["", "FEE|A|1.00", "FEE|B|2.00"]


def test_inventory_skips_markers_hidden_and_empty_files_and_keeps_odd_names(spark, folder):
    _write(f"{folder}/t/20240101/_SUCCESS", b"")
    _write(f"{folder}/t/20240101/.a.crc", b"0123456789abcdef")
    _write(f"{folder}/t/20240101/empty.csv", b"")
    _write(f"{folder}/t/20240101/a b[1].csv", "x\n1\n")
    _write(f"{folder}/t/k=1/p.csv", "x\n2\n")
    _write(f"{folder}/t/loose.csv", "x\n3\n")
    inv = file_inventory(spark, f"{folder}/t")
    assert sorted((r.folder, r.file_name) for r in inv.collect()) == [
        ("", "loose.csv"),
        ("20240101", "a b[1].csv"),
        ("k=1", "p.csv"),
    ]
    assert _rows(scan_files(spark, "csv", inv), "x") == [("1",), ("2",), ("3",)]


def test_missing_root_raises(spark, folder):
    with pytest.raises(SourceNotFound):
        file_inventory(spark, f"{folder}/nope")


def test_union_by_name_casts_to_text_instead_of_coercing(spark):
    a = spark.createDataFrame([(1,)], "a int")
    b = spark.createDataFrame([("02",)], "A string")
    c = spark.createDataFrame([(5,)], "other bigint")
    out = union_by_name([a, b, c])
    assert sorted(((r.a or ""), (r.other or 0)) for r in out.collect()) == [("", 5), ("02", 0), ("1", 0)]
    assert out.schema["a"].dataType.simpleString() == "string"


def test_merged_schema_declared_types_win():
    from pyspark.sql import types as T

    groups = [FileGroup(("A", "b"), ("int", "string"), ("p1",)), FileGroup(("a",), ("bigint",), ("p2",))]
    assert merged_schema(groups).simpleString() == "struct<a:bigint,b:string>"
    declared = T.StructType([T.StructField("a", T.StringType())])
    assert merged_schema(groups, declared).simpleString() == "struct<a:string,b:string>"


def test_result_does_not_depend_on_file_order(spark, folder):
    from itertools import permutations

    paths = []
    for i, names in enumerate([("a", "b"), ("B", "a"), ("a", "c"), ("c", "b", "a")]):
        path = f"{folder}/t/d{i}/f.parquet"
        os.makedirs(os.path.dirname(path))
        pq.write_table(pa.table({n: pa.array([f"{n}{i}"]) for n in names}), path)
        paths.append(path)
    results = set()
    for order in list(permutations(paths))[:6]:
        df = scan_by_format(spark, "parquet", list(order))
        results.add(tuple(sorted(tuple(r[c] for c in ("a", "b", "c")) for r in df.collect())))
    assert len(results) == 1
    rows = next(iter(results))
    assert len(rows) == 4 and ("a3", "b3", "c3") in rows


def test_other_spark_formats_go_through_the_generic_reader(spark, folder):
    a = _write(
        f"{folder}/t/d1/a.xml",
        "<rows><row><N_NAME>ALGERIA</N_NAME><id>1</id></row><row><N_NAME>BRAZIL</N_NAME><id>2</id></row></rows>\n",
    )
    df = scan_by_format(spark, "XML", [a], rowTag="row")
    assert _rows(df, "n_name", "id") == [("ALGERIA", 1), ("BRAZIL", 2)]


def test_orc_files_with_reordered_columns(spark, folder):
    import pyarrow.orc as orc

    p1, p2 = f"{folder}/t/d1/a.orc", f"{folder}/t/d2/b.orc"
    os.makedirs(os.path.dirname(p1))
    os.makedirs(os.path.dirname(p2))
    orc.write_table(pa.table({"id": pa.array([1], pa.int64()), "v": pa.array(["x"])}), p1)
    orc.write_table(pa.table({"v": pa.array(["y"]), "id": pa.array([2], pa.int64())}), p2)
    assert _rows(scan_by_format(spark, "orc", [p1, p2]), "id", "v") == [(1, "x"), (2, "y")]


def test_json_keys_in_two_cases_are_one_column(spark, folder):
    # Made-up records: keys change case within a file and between files, and one line is blank.
    a = _write(f"{folder}/t/d1/a.json", '{"id":1,"v":"x"}\n\n{"ID":2}\n{"id":null,"Id":3}\n')
    b = _write(f"{folder}/t/d2/b.json", '{"ID":4.5,"tags":["p"],"at":{"x.y":1}}\n')
    df = scan_by_format(spark, "json", [a, b])
    assert {f.name: f.dataType.simpleString() for f in df.schema.fields} == {"at": "struct<x.y:bigint>", "id": "double", "tags": "array<string>", "v": "string"}
    assert _rows(df, "id") == [(1.0,), (2.0,), (3.0,), (4.5,)]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_json_line_that_is_no_record_keeps_its_text(spark, folder):
    a = _write(f"{folder}/t/d1/a.json", '{"id":1}\n{"id":\n')  # the second line is cut on purpose
    rows = scan_by_format(spark, "json", [a]).collect()
    assert sorted((r["id"] or 0, r["_corrupt_record"]) for r in rows) == [(0, '{"id":'), (1, None)]


def _tasks(spark, group, read):
    """The tasks that ``read`` makes Spark run."""
    spark.sparkContext.setJobGroup(group, group)
    read()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


@pytest.mark.parametrize("fmt, text", [("json", '{"id": 1}\n'), ("csv", "id\n1\n")])
def test_many_files_are_listed_and_read_by_few_tasks(spark, folder, fmt, text):
    # Made-up one-line files; half of the names have brackets.
    paths = [_write(f"{folder}/t/part {i}{' [1]' * (i % 2)}.{fmt}", text) for i in range(200)]
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    rows = []
    assert _tasks(spark, f"many-{fmt}", lambda: rows.extend(scan_by_format(spark, fmt, paths).collect())) < 150
    assert [int(r.id) for r in rows] == [1] * 200
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
