"""Loads end to end on small landing folders built by the tests: windows, batches, rollback, vacuum."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from lakeload.functions.columns import stamp_text
from lakeload.operators.ledger import Ledger
from lakeload.plans.ingest import (
    BatchConfig,
    BatchFailed,
    TableLocation,
    TableSpec,
    ingest_batch,
    read_target,
)

UTC = timezone.utc


def D(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def land(path: str, text: str, mtime: datetime) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    ns = int(mtime.timestamp() * 1_000_000) * 1000
    os.utime(path, ns=(ns, ns))


@pytest.fixture()
def zone():
    base = tempfile.mkdtemp(prefix="lakeload-zone-")
    os.makedirs(f"{base}/landing/events")
    os.makedirs(f"{base}/landing/customers")
    return base


def events_config(base: str, load_type: str = "APPEND", **spec) -> BatchConfig:
    table = TableLocation(TableSpec("events", "fact_events", "csv", load_type, **spec), f"{base}/landing", f"{base}/curated")
    return BatchConfig("events_ingest", [table])


def ids(df) -> list[str]:
    return sorted(r.id for r in df.collect())


def test_window_is_half_open_to_the_millisecond(spark, zone):
    start, end = D(2024, 1, 11), D(2024, 1, 21)
    for name, t in [("a", start - timedelta(milliseconds=1)), ("b", start), ("c", end - timedelta(milliseconds=1)), ("d", end)]:
        land(f"{zone}/landing/events/f/{name}.csv", f"id\n{name}\n", t)
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    cfg = events_config(zone)
    ingest_batch(spark, cfg, ledger, start)
    ingest_batch(spark, cfg, ledger, end)
    target = read_target(spark, cfg.tables[0].target, ledger)
    stamps = sorted((r.id, r.delta_end_dt) for r in target.collect())
    assert stamps == [("a", stamp_text(start)), ("b", stamp_text(end)), ("c", stamp_text(end))]


def test_every_folder_loads_each_file_once(spark, zone):
    for d in range(3):
        for f in range(2):
            land(f"{zone}/landing/events/2024010{d + 1}/p{f}.csv", f"id\n{d}{f}\n", D(2024, 1, d + 1, 6))
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    cfg = events_config(zone)
    report = ingest_batch(spark, cfg, ledger, D(2024, 2, 1))
    assert report.first().source_count == 6 and report.first().target_count == 6
    assert ids(read_target(spark, cfg.tables[0].target, ledger)) == ["00", "01", "10", "11", "20", "21"]


def test_retry_of_a_batch_replaces_its_partition(spark, zone):
    land(f"{zone}/landing/events/d/a.csv", "id\n1\n2\n", D(2024, 1, 5))
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    cfg = events_config(zone)
    from lakeload.plans.ingest import ingest_table

    batch = ledger.open_batch("events_ingest", now=D(2024, 2, 1), run_by="test")
    ingest_table(spark, cfg.tables[0], batch, ledger, D(2024, 2, 1))
    ingest_table(spark, cfg.tables[0], batch, ledger, D(2024, 2, 1))
    ledger.settle_batch(batch.batch_id, D(2024, 2, 1))
    assert ids(read_target(spark, cfg.tables[0].target, ledger)) == ["1", "2"]


def test_full_refresh_supersedes_and_empty_window_keeps_snapshot(spark, zone):
    land(f"{zone}/landing/customers/s1/a.csv", "id\n1\n2\n", D(2024, 1, 5))
    land(f"{zone}/landing/customers/s2/a.csv", "id\n2\n3\n", D(2024, 1, 15))
    table = TableLocation(TableSpec("customers", "dim_customer", "csv", "FULL_REFRESH"), f"{zone}/landing", f"{zone}/curated")
    cfg = BatchConfig("customers", [table])
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    ingest_batch(spark, cfg, ledger, D(2024, 1, 11))
    ingest_batch(spark, cfg, ledger, D(2024, 1, 21))
    assert ids(read_target(spark, table.target, ledger)) == ["2", "3"]
    # The superseded snapshot stays on storage for the retention period (168 hours)...
    assert os.path.isdir(f"{zone}/curated/dim_customer/delta_end_dt=20240111000000")
    report = ingest_batch(spark, cfg, ledger, D(2024, 1, 31))
    assert report.first().status == "SUCCESS" and report.first().source_count == 0
    assert ids(read_target(spark, table.target, ledger)) == ["2", "3"]
    # ... and a later successful batch's vacuum removes it once superseded for longer.
    assert not os.path.isdir(f"{zone}/curated/dim_customer/delta_end_dt=20240111000000")
    assert os.path.isdir(f"{zone}/curated/dim_customer/delta_end_dt=20240121000000")


def test_failed_batch_rolls_back_every_target_and_keeps_earlier_snapshot(spark, zone):
    land(f"{zone}/landing/customers/s1/a.csv", "id\n1\n", D(2024, 1, 5))
    land(f"{zone}/landing/events/d/a.csv", "id\n9\n", D(2024, 1, 5))
    good = TableLocation(TableSpec("customers", "dim_customer", "csv", "FULL_REFRESH"), f"{zone}/landing", f"{zone}/curated")
    events = TableLocation(TableSpec("events", "fact_events", "csv"), f"{zone}/landing", f"{zone}/curated")
    missing = TableLocation(TableSpec("nothing_here", "fact_none", "csv"), f"{zone}/landing", f"{zone}/curated")
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    ingest_batch(spark, BatchConfig("b", [good, events]), ledger, D(2024, 1, 11))
    land(f"{zone}/landing/customers/s2/a.csv", "id\n2\n", D(2024, 1, 15))
    land(f"{zone}/landing/events/d/b.csv", "id\n8\n", D(2024, 1, 15))
    with pytest.raises(BatchFailed) as failed:
        ingest_batch(spark, BatchConfig("b", [missing, good, events]), ledger, D(2024, 1, 21))
    report = {r.source_table: r for r in failed.value.args[1].collect()}
    assert report["nothing_here"].status == "FAILED" and report["nothing_here"].target_count == 0
    assert report["customers"].status == "SUCCESS"
    assert ids(read_target(spark, good.target, ledger)) == ["1"]
    assert ids(read_target(spark, events.target, ledger)) == ["9"]
    assert not any("curr_batch_id=2" in p for p, _, _ in os.walk(f"{zone}/curated"))
    # The failed batch's window is repeated by the next run.
    ingest_batch(spark, BatchConfig("b", [good, events]), ledger, D(2024, 1, 21))
    assert ids(read_target(spark, good.target, ledger)) == ["2"]
    assert ids(read_target(spark, events.target, ledger)) == ["8", "9"]


def test_header_conflict_in_a_folder_fails_the_load(spark, zone):
    land(f"{zone}/landing/events/d/a.csv", "id,v\n1,a\n", D(2024, 1, 5))
    land(f"{zone}/landing/events/d/b.csv", "v,id\nb,2\n", D(2024, 1, 6))
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    with pytest.raises(BatchFailed) as failed:
        ingest_batch(spark, events_config(zone), ledger, D(2024, 2, 1))
    row = failed.value.args[1].first()
    assert row.status == "FAILED" and row.source_count == 2 and row.error.startswith("[HEADER_CONFLICT]")


def test_int_then_string_across_loads_fails_before_writing(spark, zone):
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = TableLocation(TableSpec("events", "fact_events", "parquet"), f"{zone}/landing", f"{zone}/curated")
    p1 = f"{zone}/landing/events/d1/a.parquet"
    os.makedirs(os.path.dirname(p1))
    pq.write_table(pa.table({"a": pa.array([1], pa.int32())}), p1)
    os.utime(p1, (D(2024, 1, 5).timestamp(),) * 2)
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    ingest_batch(spark, BatchConfig("b", [table]), ledger, D(2024, 1, 11))
    p2 = f"{zone}/landing/events/d2/a.parquet"
    os.makedirs(os.path.dirname(p2))
    pq.write_table(pa.table({"a": pa.array(["x"])}), p2)
    os.utime(p2, (D(2024, 1, 15).timestamp(),) * 2)
    with pytest.raises(BatchFailed) as failed:
        ingest_batch(spark, BatchConfig("b", [table]), ledger, D(2024, 1, 21))
    assert "CANNOT_MERGE_SCHEMAS" in failed.value.args[1].first().error
    assert [r.a for r in read_target(spark, table.target, ledger).collect()] == [1]


def test_stamp_ignores_session_time_zone(spark, zone):
    land(f"{zone}/landing/events/d/a.csv", "id\n1\n", D(2024, 1, 5))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ledger = Ledger(f"{zone}/ledger", spark=spark)
        cfg = events_config(zone)
        ingest_batch(spark, cfg, ledger, D(2024, 1, 21))
        assert read_target(spark, cfg.tables[0].target, ledger).first().delta_end_dt == "20240121000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_compacting_the_ledger_keeps_its_state(spark, zone):
    from lakeload.operators.ledger_state import current_batches, current_tasks

    land(f"{zone}/landing/events/d/a.csv", "id\n1\n", D(2024, 1, 5))
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    cfg = events_config(zone)
    ingest_batch(spark, cfg, ledger, D(2024, 1, 11))
    ingest_batch(spark, cfg, ledger, D(2024, 1, 21))
    before = (sorted(current_batches(ledger.batches()).collect()), sorted(current_tasks(ledger.tasks()).collect()))
    merged = ledger.compact()
    assert merged == {"batches": 4, "tasks": 4}
    assert len([n for n in os.listdir(f"{zone}/ledger/tasks") if n.endswith(".parquet")]) == 1
    fresh = Ledger(f"{zone}/ledger", spark=spark)
    after = (sorted(current_batches(fresh.batches()).collect()), sorted(current_tasks(fresh.tasks()).collect()))
    assert before == after
    assert ids(read_target(spark, cfg.tables[0].target, fresh)) == ["1"]


def test_ledger_functions_open_upsert_close(spark, zone):
    from lakeload.operators.ledger import close_batch, open_batch, upsert_task_status

    ledger = Ledger(f"{zone}/ledger", spark=spark)
    first = open_batch(ledger, "nightly", None, "test", D(2024, 1, 2))
    assert first.window_start == D(1970, 1, 1) and first.window_end == D(2024, 1, 2)
    schema = (
        "batch_id bigint, task_id bigint, source string, target string, task_name string, status string, "
        "load_type string, source_count bigint, target_count bigint, recorded_at timestamp"
    )
    # Made-up task events: one task succeeds, one is replayed as STARTED after its final row.
    events = spark.createDataFrame(
        [
            (first.batch_id, 1, "s/a", "t/a", "a", "STARTED", "APPEND", 0, 0, D(2024, 1, 2)),
            (first.batch_id, 1, "s/a", "t/a", "a", "SUCCESS", "APPEND", 5, 5, D(2024, 1, 2)),
            (first.batch_id, 1, "s/a", "t/a", "a", "STARTED", "APPEND", 0, 0, D(2024, 1, 2)),
        ],
        schema,
    )
    current = upsert_task_status(ledger, events).collect()
    assert [(r.task_id, r.status, r.source_count) for r in current] == [(1, "SUCCESS", 5)]
    fresh = Ledger(f"{zone}/ledger", spark=spark)
    assert close_batch(fresh, first.batch_id, D(2024, 1, 2)).first().status == "SUCCESS"
    assert close_batch(fresh, first.batch_id, D(2024, 1, 2)).first().previous_status == "SUCCESS"
    second = open_batch(fresh, "nightly", None, "test", D(2024, 1, 3))
    assert second.window_start == D(2024, 1, 2) and second.batch_id == first.batch_id + 1


def test_source_row_count_is_filled_by_the_write(spark, zone):
    from lakeload.operators.stamp import stamp_batch
    from lakeload.operators.targets import source_row_count

    df, obs = source_row_count(stamp_batch(spark.range(7), D(2024, 1, 2), 1))
    df.write.mode("overwrite").parquet(f"{zone}/counted")
    assert obs.get["rows"] == 7


def test_recover_unclosed_batches_fails_and_rolls_back_a_crashed_run(spark, zone):
    from lakeload.plans.ingest import ingest_table, recover_unclosed_batches

    land(f"{zone}/landing/events/d/a.csv", "id\n1\n", D(2024, 1, 5))
    land(f"{zone}/landing/events/d/b.csv", "id\n2\n", D(2024, 1, 15))
    ledger = Ledger(f"{zone}/ledger", spark=spark)
    cfg = events_config(zone)
    ingest_batch(spark, cfg, ledger, D(2024, 1, 11))
    # A run that loaded its table and then crashed before closing its batch.
    crashed = ledger.open_batch("events_ingest", now=D(2024, 1, 21), run_by="test")
    ingest_table(spark, cfg.tables[0], crashed, ledger, D(2024, 1, 21))
    target = cfg.tables[0].target
    fresh = Ledger(f"{zone}/ledger", spark=spark)
    got = recover_unclosed_batches(spark, fresh, [target], D(2024, 1, 22)).collect()
    assert [(r.batch_id, r.rows_removed) for r in got] == [(crashed.batch_id, 1)]
    assert recover_unclosed_batches(spark, fresh, [target], D(2024, 1, 22)).count() == 0
    assert ids(read_target(spark, target, fresh)) == ["1"]
    # The next run repeats the crashed window.
    ingest_batch(spark, cfg, fresh, D(2024, 1, 21))
    assert ids(read_target(spark, target, fresh)) == ["1", "2"]
