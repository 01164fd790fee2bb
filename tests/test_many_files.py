"""Loads of many files: what Spark lists and writes must grow with the files, and no faster."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from lakeload.operators.targets import write_loads
from lakeload.plans.ingest import  read_target
from lakeload.sources.discovery import file_inventory, listing_tasks, stream_session
from lakeload.sources.readers import probe_schemas, scan_files

NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land(folder, names):
    folder.mkdir(parents=True)
    for number, name in enumerate(names):
        (folder / name).write_text(f"id\n{number}\n")


def test_a_stream_keeps_the_settings_but_lists_with_few_tasks(spark):
    session = stream_session(spark)
    assert int(session.conf.get(LISTING)) <= 4 * spark.sparkContext.defaultParallelism < int(spark.conf.get(LISTING))
    assert session.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")


def test_files_are_listed_by_few_tasks_and_text_files_are_not_opened(spark, tmp_path):
    for day in range(40):
        land(tmp_path / "in" / f"d{day}", [f"{n}.txt" for n in range(40)])
    files = file_inventory(spark, f"{tmp_path}/in")
    assert files.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism and files.count() == 1600
    probed = probe_schemas(files, "text")
    assert "MapInPandas" not in probed._jdf.queryExecution().toString() and probed.first().columns == ["value"]


def test_loads_written_again_replace_only_their_own_partitions(spark, tmp_path):
    target, loads = f"{tmp_path}/fact", [("20240101000000", 1), ("20240201000000", 2)]
    rows = spark.createDataFrame([(i, *loads[i % 2]) for i in range(10)], "id bigint, delta_end_dt string, curr_batch_id bigint")
    assert write_loads(rows, target, "a", loads) == {loads[0]: 5, loads[1]: 5}
    assert write_loads(rows.where("id = 1"), target, "a", loads) == {loads[0]: 5, loads[1]: 1}


def test_many_small_files_are_read_by_few_tasks_and_each_row_once(spark, tmp_path):
    land(tmp_path / "in" / "d1", [f"{n}.csv" for n in range(600)])
    rows = scan_files(spark, "csv", file_inventory(spark, f"{tmp_path}/in"))
    assert rows.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(int(r.id) for r in rows.collect()) == list(range(600))


def test_listings_are_not_kept_for_later_readers(spark):
    kept = "spark.sql.hive.filesourcePartitionFileCacheSize"
    before = spark.conf.get(kept)
    with listing_tasks(spark):
        assert spark.conf.get(kept) == "0"
    assert spark.conf.get(kept) == before


def test_json_types_are_inferred_only_if_some_are_not_declared(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"ID": 1, "v": "x"}\n{"id": 2}\n')
    files = spark.createDataFrame([(f"file:{tmp_path}/a.json",)], "path string")
    jobs = []
    for schema in ("id bigint, v string", "id bigint"):
        spark.sparkContext.setJobGroup(schema, schema)
        rows = scan_files(spark, "json", files, spark.createDataFrame([], schema).schema)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(schema)))
        assert sorted((r.id, r.v) for r in rows.collect()) == [(1, "x"), (2, None)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] < jobs[1]
