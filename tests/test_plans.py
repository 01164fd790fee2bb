"""Physical plans: loads never shuffle payload rows or run Python on them; target reads prune."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from lakeload.operators.stamp import stamp_batch
from lakeload.operators.targets import read_partitions, write_append_partitioned
from lakeload.plans.config import batch_config
from lakeload.sources.readers import scan_by_format


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plan_has_no_exchange_and_no_python(spark):
    folder = tempfile.mkdtemp(prefix="lakeload-plan-")
    paths = []
    for i, names in enumerate([("a", "b"), ("b", "a"), ("A", "b", "c")]):
        path = f"{folder}/t/d{i}/f.parquet"
        os.makedirs(os.path.dirname(path))
        pq.write_table(pa.table({n: pa.array([i], pa.int32() if n.lower() == "a" else pa.int64()) for n in names}), path)
        paths.append(path)
    load = stamp_batch(scan_by_format(spark, "parquet", paths), datetime(2024, 1, 21, tzinfo=timezone.utc), 3)
    plan = _plan(load)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "Union" in plan
    assert load.count() == 3


def test_target_read_prunes_to_live_partitions(spark):
    from pyspark.sql import types as T

    target = tempfile.mkdtemp(prefix="lakeload-plan-target-") + "/fact"
    for batch, end in ((1, 11), (2, 21)):
        df = spark.createDataFrame([(batch,)], "v bigint")
        write_append_partitioned(stamp_batch(df, datetime(2024, 1, end, tzinfo=timezone.utc), batch), target)
    read = read_partitions(spark, target, T.StructType([T.StructField("v", T.LongType())]), [("20240121000000", 2), ("20240131000000", 3)])
    assert [f.split("/")[-3:-1] for f in read.inputFiles()] == [["delta_end_dt=20240121000000", "curr_batch_id=2"]]
    assert read.first().delta_end_dt == "20240121000000"
    assert [r.v for r in read.collect()] == [2]


def test_a_large_csv_file_without_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    columns = ["spec_id", "container_key", "source_table", "target_table", "format", "load_type", "key_column", "source_system"]
    columns += ["source_database", "target_system", "target_database", "task_name", "batch_name", "batch_desc"]
    specs = spark.createDataFrame([(k, "c", name, name, "csv", *["x"] * 9, 1) for k, name in enumerate(("plain", "quoted"))], [*columns, "retention_hours"])
    containers = spark.createDataFrame([("c", "staging", "in/"), ("c", "target", "out/")], "container_key string, role string, root_path string")
    options = {t.spec.source_table: t.spec.options for t in batch_config(specs, containers, "x", one_line_records=["plain"]).tables}
    (tmp_path / "big.csv").write_text("id,v\n" + "".join(f"{k},{'x' * 90}\n" for k in range(60_000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        reads = {name: scan_by_format(spark, "csv", [f"file:{tmp_path}/big.csv"], **own) for name, own in options.items()}
        assert reads["plain"].rdd.getNumPartitions() > 3 and reads["quoted"].rdd.getNumPartitions() == 1
        assert all(df.count() == df.select("id").distinct().count() == 60_000 for df in reads.values())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
