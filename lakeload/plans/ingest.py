"""Loading tables: one table for one window, one audited batch of tables, and backfills.

A load is one Spark plan per schema group: ``FileScan -> Project (rename, cast) -> Union ->
Project (stamp) -> partitioned write``. Nothing shuffles payload rows. The driver holds only the
chosen file paths (which Spark's file index needs anyway) and a few ledger rows.

The ledger records every step: ``STARTED`` before the load, ``SUCCESS`` or ``FAILED`` with source
and target counts after it, and the batch outcome at the end. A failed table does not stop the
others, but it fails the batch; a failed batch is rolled back from every target it wrote, then
the job raises. A successful batch vacuums loads past their retention.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import (
    FAILED,
    STARTED,
    SUCCESS,
    effective_load_type_text,
    stamp_text,
    utc,
)
from lakeload.functions.types import SchemaConflict
from lakeload.operators.ledger import Batch, Ledger, TaskRecord
from lakeload.operators.ledger_state import current_batches, ledger_loads, live_loads
from lakeload.operators.maintenance import rollback_batch, vacuum_retention
from lakeload.operators.schema import evolve_schema, schema_from_json, schema_to_json
from lakeload.operators.selection import changed_folders, mtime_window_filter
from lakeload.operators.stamp import SOURCE_COLUMN, source_key, stamp_batch
from lakeload.operators.targets import (
    read_partitions,
    write_append_partitioned,
    write_full_refresh,
)
from lakeload.sources.discovery import SourceNotFound, file_inventory, table_root
from lakeload.sources.readers import group_files, normalize_format, probe_schemas, scan_groups, scan_tasks


@dataclass(frozen=True)
class TableSpec:
    """One configured table: where it lands, where it loads to, and how."""

    source_table: str
    target_table: str
    format: str
    load_type: str | None = None
    key_column: str | None = None
    source_system: str | None = None
    source_database: str | None = None
    target_system: str | None = None
    target_database: str | None = None
    task_name: str | None = None
    # "file": load the files whose mtime is in the window. "folder": load every file of each drop
    # folder that received a file in the window (for snapshots delivered as multi-file folders).
    granularity: str = "file"
    # Types to read columns as (required for timestamps in JSON); other columns come from the files.
    schema: T.StructType | None = None
    # Fail the load when files of one drop folder disagree on their CSV header.
    fail_on_header_conflict: bool = True
    # How long the target keeps superseded loads; None: as long as the batch's setting says.
    retention_hours: int | None = None
    options: dict = field(default_factory=dict)

    @property
    def effective_load_type(self) -> str:
        return effective_load_type_text(self.load_type)


@dataclass(frozen=True)
class TableLocation:
    spec: TableSpec
    staging_root: str
    target_root: str | None

    @property
    def source(self) -> str:
        return table_root(self.staging_root, self.spec.source_table)

    @property
    def target(self) -> str | None:
        return table_root(self.target_root, self.spec.target_table) if self.target_root else None


@dataclass(frozen=True)
class TaskOutcome:
    source_table: str
    target_table: str
    target: str | None
    load_type: str
    status: str
    source_count: int
    target_count: int
    error: str | None
    files_read: int = 0


class BatchFailed(RuntimeError):
    """Raised after a failed batch has been recorded and rolled back."""


def _error_text(exc: BaseException) -> str:
    text = str(exc).strip() or type(exc).__name__
    if not text.startswith("["):
        text = f"[{type(exc).__name__}] {text}"
    return text


def select_files(spark: SparkSession, loc: TableLocation, start: datetime, end: datetime) -> DataFrame:
    """The staged data files a load of ``[start, end)`` reads."""
    inventory = file_inventory(spark, loc.source)
    if loc.spec.granularity == "folder":
        return changed_folders(inventory, start, end, folder_keys=("folder",))
    return mtime_window_filter(inventory, start, end)


def _header_conflicts(probed: DataFrame, files: DataFrame) -> list[str]:
    per_folder = (
        probed.join(files.select("path", "folder"), "path")
        .groupBy("folder")
        .agg(F.size(F.collect_set("columns")).alias("n_headers"))
        .where(F.col("n_headers") > 1)
        .select("folder")
        .collect()
    )
    return sorted(r.folder for r in per_folder)


def stored_schema(ledger: Ledger, target: str) -> T.StructType | None:
    """The target's schema after its latest successful load, as recorded in the ledger."""
    return schema_from_json(ledger.target_schema_json(target))


def task_record(loc: TableLocation) -> TaskRecord:
    spec = loc.spec
    return TaskRecord(
        source=loc.source,
        target=loc.target or table_root("", spec.target_table),
        task_name=spec.task_name or f"load_{spec.target_table}",
        load_type=spec.effective_load_type,
        source_system=spec.source_system,
        source_database=spec.source_database,
        key_column=spec.key_column,
        target_system=spec.target_system,
        target_database=spec.target_database,
    )


def ingest_table(
    spark: SparkSession,
    loc: TableLocation,
    batch: Batch,
    ledger: Ledger,
    now: datetime,
    files: DataFrame | None = None,
    part: str = "",
) -> TaskOutcome:
    """Load one table for the batch's window and record the task in the ledger.

    Picks files by mtime, reads each by its own header, aligns columns by name, checks the result
    against the target's stored schema, stamps it, and writes the load's partition. Any failure
    is recorded as ``FAILED`` with target count 0; nothing is written for it. Loading a source again
    in the same batch replaces its own rows and leaves those of other sources of the target.

    ``files`` (``path, folder, mtime, length``) are loaded instead of those of the window, and ``part``
    tells several such loads of one source and batch apart.
    """
    spec = loc.spec
    target = loc.target
    source = source_key(loc.source) + part
    record = task_record(loc)
    task_id = ledger.next_task_id()
    ledger.record_task(batch, task_id, record, STARTED, now)
    source_count = 0
    files_read = 0
    probed = None
    try:
        fmt = normalize_format(spec.format)
        files = (select_files(spark, loc, batch.window_start, batch.window_end) if files is None else files).cache()
        probed = probe_schemas(files, fmt).cache()
        groups = group_files(probed)
        files_read = sum(len(g.paths) for g in groups)
        if groups:
            ledger.record_files(batch, task_id, record, files)
        data = scan_groups(spark, fmt, groups, spec.schema, scan_tasks(files, groups), **spec.options)
        if fmt == "csv" and spec.fail_on_header_conflict:
            conflicts = _header_conflicts(probed, files)
            if conflicts:
                source_count = data.count()
                raise SchemaConflict(f"[HEADER_CONFLICT] files of folder(s) {conflicts} disagree on their header")
        if target is None:
            source_count = data.count()
            raise SourceNotFound(f"[TARGET_NOT_FOUND] no target root is paired with {loc.staging_root}")
        current = stored_schema(ledger, target)
        if not groups:
            # An empty window succeeds and leaves the target as it was (no partition is written).
            ledger.record_task(
                batch, task_id, record, SUCCESS, now, 0, 0,
                schema_json=schema_to_json(current) if current is not None else None,
            )
            return TaskOutcome(spec.source_table, spec.target_table, target, spec.effective_load_type, SUCCESS,
                               0, 0, None, 0)
        data, merged = evolve_schema(data, current)
        stamped = stamp_batch(data, batch.window_end, batch.batch_id)
        write = write_full_refresh if spec.effective_load_type == "FULL_REFRESH" else write_append_partitioned
        source_count = write(stamped, target, source).rows_written
        target_count = _partition_rows(spark, target, batch, source)
        ledger.record_task(
            batch, task_id, record, SUCCESS, now, source_count, target_count, schema_json=schema_to_json(merged)
        )
        return TaskOutcome(spec.source_table, spec.target_table, target, spec.effective_load_type, SUCCESS,
                           source_count, target_count, None, files_read)
    except Exception as exc:  # the task fails, the batch carries on
        error = _error_text(exc)
        ledger.record_task(batch, task_id, record, FAILED, now, source_count, 0, error=error)
        return TaskOutcome(spec.source_table, spec.target_table, target, spec.effective_load_type, FAILED,
                           source_count, 0, error, files_read)
    finally:
        for cached in (files, probed):
            if cached is not None:
                cached.unpersist()


def _partition_rows(spark: SparkSession, target: str, batch: Batch, source: str) -> int:
    """Rows of a source actually present in the load's partition, counted from the written files."""
    rows = read_partitions(spark, target, T.StructType([]), [(stamp_text(batch.window_end), batch.batch_id)], with_source=True)
    return rows.where(F.col(SOURCE_COLUMN) == source).count()


@dataclass(frozen=True)
class BatchConfig:
    batch_name: str
    tables: Sequence[TableLocation]
    run_by: str = "lakeload"
    batch_desc: str | None = None
    retention_hours: int = 168
    # Tables loaded at once. Each load is its own Spark job; running several keeps the cluster busy
    # when single tables are small, while each large table still uses every executor.
    max_parallel_tables: int = 4


def ingest_batch(
    spark: SparkSession, config: BatchConfig, ledger: Ledger, now: datetime, vacuum: bool = True
) -> DataFrame:
    """Run one audited batch and return its task report.

    Opens the batch (its window starts at the last successful window end of the name), loads every
    table, and closes the batch once. On failure every target of the batch loses this batch's
    partitions and ``BatchFailed`` is raised; on success loads past retention are vacuumed.

    The report has ``source_table, target_table, load_type, status, source_count, target_count,
    delta_end_dt, batch_status, files_read, error``.
    """
    now = utc(now).replace(microsecond=0)
    batch = ledger.open_batch(config.batch_name, now=now, run_by=config.run_by, batch_desc=config.batch_desc)
    by_target: dict[object, list[int]] = {}
    for number, loc in enumerate(config.tables):
        by_target.setdefault(loc.target or number, []).append(number)

    def load_target(numbers: list[int]) -> list[tuple[int, TaskOutcome]]:
        """Sources of one target load one after the other, so that each sees the columns the last one added."""
        return [(n, ingest_table(spark, config.tables[n], batch, ledger, now)) for n in numbers]

    targets = sorted({loc.target for loc in config.tables if loc.target})
    workers = max(1, min(config.max_parallel_tables, len(by_target)))
    try:
        with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="lakeload-load") as pool:
            done = dict(pair for pairs in pool.map(load_target, by_target.values()) for pair in pairs)
        _, status = ledger.settle_batch(batch.batch_id, now)
    except Exception:  # the ledger could not be written: the batch fails, and its window is loaded again
        if ledger.settle_batch(batch.batch_id, now, failed=True)[1] != SUCCESS:
            rollback_batch(spark, targets, batch.batch_id)
        raise
    outcomes = [done[number] for number in range(len(config.tables))]
    stamp = stamp_text(batch.window_end)
    report = spark.createDataFrame(
        [
            (o.source_table, o.target_table, o.load_type, o.status, o.source_count, o.target_count, stamp, status,
             o.files_read, o.error)
            for o in outcomes
        ],
        "source_table string, target_table string, load_type string, status string, source_count bigint, "
        "target_count bigint, delta_end_dt string, batch_status string, files_read bigint, error string",
    )
    if status != SUCCESS:
        rollback_batch(spark, targets, batch.batch_id)
        raise BatchFailed(f"batch {batch.batch_id} ({config.batch_name}) failed and was rolled back", report)
    if vacuum:
        hours: dict[str, int] = {}
        for loc in config.tables:
            if loc.target and loc.spec.retention_hours is not None:
                hours[loc.target] = max(hours.get(loc.target, 0), loc.spec.retention_hours)
        vacuum_retention(spark, targets, ledger, config.retention_hours, as_of=now, hours_by_target=hours)
    return report


def backfill_windows(
    spark: SparkSession,
    config: BatchConfig,
    ledger: Ledger,
    window_ends: Sequence[datetime],
    before_each=None,
) -> list[DataFrame]:
    """Catch tables up with one batch per window end, in order.

    Each batch starts where the last successful one of the name ended, so a failed window is
    retried by the next run. ``before_each(window_end)`` runs before each batch (for example to
    wait for the landing zone to be complete up to that time). Retention clean-up runs once,
    after the last window.
    """
    reports = []
    ends = list(window_ends)
    for i, end in enumerate(ends):
        if before_each is not None:
            before_each(end)
        try:
            reports.append(ingest_batch(spark, config, ledger, end, vacuum=(i == len(ends) - 1)))
        except BatchFailed as failed:
            reports.append(failed.args[1])
    return reports


def read_target(spark: SparkSession, target: str, ledger: Ledger, with_source: bool = False) -> DataFrame:
    """Open a target in its current published state, as the ledger describes it.

    Only loads of successful batches appear, and for full refreshes only the newest snapshot with
    rows and what was appended after it. The schema is the one recorded by the latest successful
    load, so older partitions read null for columns added since. Only the live loads' folders are
    listed: superseded, failed and unfinished loads are never opened. ``with_source`` adds ``load_source``,
    the ``source_key`` of each row's source.
    """
    batches, tasks = ledger.batches(), ledger.tasks()
    loads = ledger_loads(batches, tasks, [target])
    live = live_loads(batches, tasks, loads).select("delta_end_dt", "curr_batch_id").collect()
    schema = stored_schema(ledger, target) or T.StructType([])
    return read_partitions(spark, target, schema, sorted({tuple(r) for r in live}), with_source)


def window_ends_daily(first_end: datetime, last_end: datetime) -> list[datetime]:
    out, end = [], utc(first_end)
    while end <= utc(last_end):
        out.append(end)
        end = end + timedelta(days=1)
    return out


def recover_unclosed_batches(
    spark: SparkSession, ledger: Ledger, targets: Sequence[str], now: datetime, batch_name: str | None = None
) -> DataFrame:
    """Fail and roll back batches a crashed run left open, so the next run can repeat their window.

    Every batch whose current row is ``STARTED`` (of ``batch_name``, or of every name) gets a
    closing ``FAILED`` row, and its partitions are removed from every given target. Returns
    ``batch_id, batch_name, rows_removed``. Running it again finds nothing to do.
    """
    open_rows = current_batches(ledger.batches()).where(F.col("status") == STARTED)
    if batch_name is not None:
        open_rows = open_rows.where(F.col("batch_name") == batch_name)
    stuck = open_rows.select("batch_id", "batch_name").orderBy("batch_id").collect()  # open batches: a handful
    if not stuck:
        return spark.createDataFrame([], "batch_id bigint, batch_name string, rows_removed bigint")
    ledger.close_batches(
        spark.createDataFrame([(r.batch_id, FAILED) for r in stuck], "batch_id bigint, status string"), utc(now)
    )
    results = []
    for r in stuck:
        removed = rollback_batch(spark, list(targets), r.batch_id).agg(F.sum("rows_removed")).first()[0] or 0
        results.append((r.batch_id, r.batch_name, int(removed)))
    return spark.createDataFrame(results, "batch_id bigint, batch_name string, rows_removed bigint")
