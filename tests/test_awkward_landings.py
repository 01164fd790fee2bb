"""Landing files and targets that once lost rows; the expected rows are written by hand."""

from __future__ import annotations

import gzip
import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from lakeload.operators.ledger import SUCCESS, Ledger, TaskRecord
from lakeload.operators.schema import union_by_name
from lakeload.operators.targets import write_append_partitioned
from lakeload.plans.ingest import BatchConfig, TableLocation, TableSpec, ingest_batch, ingest_table, read_target
from lakeload.plans.ledger_reports import score_load_volumes
from lakeload.sources.readers import scan_files


def at(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def read(spark, fmt, path, declared=None):
    files = spark.createDataFrame([(f"file:{path}",)], "path string")
    return [row.asDict() for row in scan_files(spark, fmt, files, declared).collect()]


@pytest.mark.parametrize("declared", [None, T.StructType([T.StructField("id", T.LongType())])])
def test_json_columns_come_from_every_record(spark, tmp_path, declared):
    (tmp_path / "a.json").write_text('{"Id": 1, "Amt": 5}\n{"Id": 2, "Amt": 5.5, "note": "x"}\n')
    rows = read(spark, "json", tmp_path / "a.json", declared)
    assert rows == [{"id": 1, "amt": 5.0, "note": None}, {"id": 2, "amt": 5.5, "note": "x"}]


def test_csv_header_with_a_line_break_and_compression(spark, tmp_path):
    with gzip.open(tmp_path / "a.csv.gz", "wt") as file:
        file.write('id,"full\nname",amt\n1,Ann,5\n')
    assert read(spark, "csv", tmp_path / "a.csv.gz") == [{"id": "1", "full\nname": "Ann", "amt": "5"}]


@pytest.mark.parametrize("retried", ["a", "b"])
def test_retrying_one_source_of_a_shared_target_keeps_the_other(spark, tmp_path, retried):
    sources = {}
    for name in "ab":
        folder = tmp_path / "in" / name
        folder.mkdir(parents=True)
        (folder / "1.csv").write_text(f"id,{name}\n{name}1,x\n{name}2,y\n")
        os.utime(folder / "1.csv", (at(2).timestamp() - 60,) * 2)
        sources[name] = TableLocation(TableSpec(name, "shared", "csv"), f"file:{tmp_path}/in/", f"file:{tmp_path}/out/")
    ledger = Ledger(f"file:{tmp_path}/ledger", spark=spark)
    batch = ledger.open_batch("load", now=at(2), run_by="test")
    outcomes = [ingest_table(spark, sources[name], batch, ledger, at(2)) for name in ("a", "b", retried, retried)]
    ledger.settle_batch(batch.batch_id, at(2))
    assert [(o.source_count, o.target_count) for o in outcomes] == [(2, 2)] * 4
    rows = read_target(spark, sources["a"].target, ledger, with_source=True).collect()
    assert sorted((r.id, r.load_source.split("-")[0]) for r in rows) == [("a1", "a"), ("a2", "a"), ("b1", "b"), ("b2", "b")]


def test_rolled_back_load_leaves_no_schema(spark, tmp_path):
    ledger = Ledger(str(tmp_path / "ledger"), spark=spark)
    batch = ledger.open_batch("load", now=at(2), run_by="test")
    for target, status in (("x/good", SUCCESS), ("x/bad", "FAILED")):
        record = TaskRecord(source="s", target=target, task_name="t", load_type="APPEND", source_system="s", source_database="d", key_column=None, target_system="t", target_database="d")
        ledger.record_task(batch, ledger.next_task_id(), record, status, at(2), 1, 1, schema_json="{}")
    ledger.settle_batch(batch.batch_id, at(2))
    assert ledger.target_schema_json("x/good") is None
    assert Ledger(str(tmp_path / "ledger"), spark=spark).target_schema_json("x/good") is None


def test_load_volume_stands_out_against_equal_ones(spark):
    batches = [(k, 2, "b", "SUCCESS", at(k), at(k + 1), at(k + 1)) for k in range(1, 12)]
    tasks = [(k, 2, k, "root/t", "SUCCESS", 1_000_000 if k == 11 else 1_000, at(k + 1)) for k in range(1, 12)]
    batch_log = spark.createDataFrame(batches, "batch_id long, seq long, batch_name string, status string, window_start timestamp, window_end timestamp, recorded_at timestamp")
    task_log = spark.createDataFrame(tasks, "batch_id long, seq long, task_id long, target string, status string, source_count long, recorded_at timestamp")
    assert [r.task_id for r in score_load_volumes(batch_log, task_log).where("is_anomaly").collect()] == [11]


def test_nested_records_keep_their_types(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    old = pa.struct([("Code", pa.int32())])
    new = pa.struct([("acct", pa.string()), ("code", pa.int64())])
    lines = [[{"amount": 5}], [{"amount": 5.5}, None]]
    for name, head, number, line in (("a", old, pa.int64(), lines[0]), ("b", new, pa.float64(), lines[1])):
        record = {"Code": 1} if name == "a" else {"acct": "x", "code": 2}
        columns = {
            "head": pa.array([record, None], head),
            "lines": pa.array([line, None], pa.list_(pa.struct([("amount", number)]))),
            "flags": pa.array([[("k", None)], None], pa.map_(pa.string(), pa.string())),
        }
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    files = spark.createDataFrame([(f"file:{tmp_path}/{name}.parquet",) for name in "ab"], "path string")
    found = scan_files(spark, "parquet", files)
    assert found.schema.simpleString() == "struct<head:struct<Code:bigint,acct:string>,lines:array<struct<amount:double>>,flags:map<string,string>>"
    rows = [r.asDict(recursive=True) for r in found.where("head is not null").orderBy("head.code").collect()]
    assert rows == [
        {"head": {"Code": 1, "acct": None}, "lines": [{"amount": 5.0}], "flags": {"k": None}},
        {"head": {"Code": 2, "acct": "x"}, "lines": [{"amount": 5.5}, None], "flags": {"k": None}},
    ]
    assert found.where("head is null and lines is null and flags is null").count() == 2


def test_union_widens_numbers_and_keeps_names_with_dots(spark):
    parts = [spark.sql(q) for q in ("select 1 as `a.b`, 2S as n, 1.5BD as d", "select 2.5D as `a.b`, 70000 as n, 7 as d")]
    found = union_by_name(parts)
    assert found.schema.simpleString() == "struct<a.b:double,n:int,d:decimal(11,1)>"
    assert sorted(map(tuple, found.collect())) == [(1.0, 2, Decimal("1.5")), (2.5, 70000, Decimal("7.0"))]


def landing(tmp_path, name: str, retention_hours: int | None = None) -> TableLocation:
    (tmp_path / "in" / name).mkdir(parents=True)
    spec = TableSpec(name, name, "csv", "FULL_REFRESH", retention_hours=retention_hours)
    return TableLocation(spec, f"file:{tmp_path}/in/", f"file:{tmp_path}/out/")


def land(tmp_path, name: str, day: int) -> None:
    path = tmp_path / "in" / name / f"{day}.csv"
    path.write_text(f"id\n{day}\n")
    os.utime(path, (at(day).timestamp() - 60,) * 2)


def test_each_table_has_its_own_retention(spark, tmp_path):
    ledger = Ledger(f"file:{tmp_path}/ledger", spark=spark)
    config = BatchConfig("load", [landing(tmp_path, "short", 1), landing(tmp_path, "long", 10_000)])
    for day in (2, 3, 9):
        for name in ("short", "long"):
            land(tmp_path, name, day)
        ingest_batch(spark, config, ledger, at(day))
    ingest_batch(spark, config, ledger, at(20))
    assert len(list((tmp_path / "out" / "short").rglob("*.parquet"))) == 1
    assert len(list((tmp_path / "out" / "long").rglob("*.parquet"))) == 3


def test_batch_fails_when_a_ledger_write_fails(spark, tmp_path, monkeypatch):
    ledger = Ledger(f"file:{tmp_path}/ledger", spark=spark)
    config = BatchConfig("load", [landing(tmp_path, "t")])
    land(tmp_path, "t", 2)
    record = ledger.record_task

    def broken(batch, task_id, task, status, *args, **kwargs):
        if status != "STARTED":
            raise OSError("no space left")
        record(batch, task_id, task, status, *args, **kwargs)

    monkeypatch.setattr(ledger, "record_task", broken)
    with pytest.raises(OSError, match="no space"):
        ingest_batch(spark, config, ledger, at(2))
    assert not list((tmp_path / "out" / "t").rglob("*.parquet"))
    monkeypatch.undo()
    ingest_batch(spark, config, ledger, at(3))
    assert [r.id for r in read_target(spark, config.tables[0].target, ledger).collect()] == ["2"]


def test_nested_json_keeps_its_types(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1, "who": {"Name": "x"}, "n": [1, null], "e": {}}\n{"id": 2, "who": {"age": 3}, "n": [], "e": null}\n')
    (tmp_path / "b.json").write_text('{"id": 3, "who": null, "n": [1.5]}\n')
    files = spark.createDataFrame([(f"file:{tmp_path}/{name}.json",) for name in "ab"], "path string")
    rows = [r.asDict(recursive=True) for r in scan_files(spark, "json", files).orderBy("id").collect()]
    assert rows == [
        {"id": 1, "who": {"Name": "x", "age": None}, "n": [1.0, None], "e": "{}"},
        {"id": 2, "who": {"Name": None, "age": 3}, "n": [], "e": None},
        {"id": 3, "who": None, "n": [1.5], "e": None},
    ]
