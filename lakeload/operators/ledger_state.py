"""The state the append-only ledgers describe: current rows, loads, live loads and vacuum actions.

The batch and task ledgers are append-only. Retried audit calls may write a row twice, so exact
repeats count once, and the row with the highest ``seq`` per key is the current state. Every
function here is a grouped aggregate or an equi-join over ledger-sized data; ``max_by`` keeps the
"latest row per key" step a hash aggregate with map-side partial aggregation instead of a sort.

A *load* is the set of files a batch wrote under one target, identified by
``(target_table, curr_batch_id)``. A load *succeeded* when both its batch and the matching task
are currently ``SUCCESS``. The *live* loads of a target are what a reader sees: the newest
succeeded full refresh with rows and every succeeded load stamped after it, or every succeeded
load when the target never had such a refresh.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.columns import (
    EPOCH,
    FAILED,
    FULL_REFRESH,
    SUCCESS,
    is_marker_name,
    micros,
    table_name_of,
    ts_lit,
)


def latest_by(df: DataFrame, keys: list[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the greatest ``order``; exact copies collapse to one."""
    order_col = F.col(order) if isinstance(order, str) else order
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), order_col).alias("_latest"))
        .select("_latest.*")
    )


def current_batches(batch_log: DataFrame) -> DataFrame:
    """Each batch's current row: its highest ``seq``."""
    return latest_by(batch_log, ["batch_id"], "seq")


def current_tasks(task_log: DataFrame) -> DataFrame:
    """Each task's current row: its highest ``seq``."""
    return latest_by(task_log, ["task_id"], "seq")


def cut_at(log: DataFrame, as_of: datetime) -> DataFrame:
    """The ledger as it stood at ``as_of``: rows recorded strictly before it."""
    return log.where(F.col("recorded_at") < ts_lit(as_of))


def batch_close_times(batch_log: DataFrame) -> DataFrame:
    """``batch_id, closed_at``: when each batch's closing (seq 2) row was recorded."""
    return batch_log.where(F.col("seq") == 2).groupBy("batch_id").agg(F.min("recorded_at").alias("closed_at"))


def sum_or_null(values: Column, keep: Column) -> Column:
    """Sum of ``values`` over rows where ``keep`` holds; null if any of them is null; 0 if none."""
    return F.when(
        F.count_if(keep & values.isNull()) > 0,
        F.lit(None).cast("bigint"),
    ).otherwise(F.coalesce(F.sum(F.when(keep, values)), F.lit(0)).cast("bigint"))


def target_loads(target_files: DataFrame) -> DataFrame:
    """One row per load in a target file listing, with its files, rows and bytes.

    Columns: ``target_table, curr_batch_id, delta_end_dt, n_files, n_rows, bytes``. Markers count
    towards bytes but carry no rows.
    """
    data = ~is_marker_name("file_name")
    return target_files.groupBy("target_table", "curr_batch_id").agg(
        F.max("delta_end_dt").alias("delta_end_dt"),
        F.count_if(data).cast("bigint").alias("n_files"),
        sum_or_null(F.col("n_rows"), data).alias("n_rows"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def task_per_load(tasks: DataFrame) -> DataFrame:
    """Current task state keyed as a load is: ``(batch_id, target_table)``."""
    return (
        tasks.withColumn("target_table", table_name_of("target"))
        .groupBy("batch_id", "target_table")
        .agg(
            F.max_by("status", "task_id").alias("task_status"),
            F.max_by("load_type", "task_id").alias("load_type"),
        )
    )


def load_states(batch_log: DataFrame, task_log: DataFrame, target_files: DataFrame) -> DataFrame:
    """Every load with its ledger state and whether readers see it.

    Columns: ``target_table, curr_batch_id, delta_end_dt, n_files, n_rows, bytes, batch_status,
    closed_at, task_status, load_type, succeeded, live, superseded_by_closed_at``.
    ``superseded_by_closed_at`` is the close time of the live full refresh that hides a succeeded,
    non-live load.
    """
    batches = current_batches(batch_log).select("batch_id", F.col("status").alias("batch_status"))
    closes = batch_close_times(batch_log)
    tasks = task_per_load(current_tasks(task_log))
    loads = (
        target_loads(target_files)
        .join(batches.withColumnRenamed("batch_id", "curr_batch_id"), "curr_batch_id", "left")
        .join(closes.withColumnRenamed("batch_id", "curr_batch_id"), "curr_batch_id", "left")
        .join(tasks.withColumnRenamed("batch_id", "curr_batch_id"), ["curr_batch_id", "target_table"], "left")
        .withColumn(
            "succeeded",
            F.coalesce((F.col("batch_status") == SUCCESS) & (F.col("task_status") == SUCCESS), F.lit(False)),
        )
    )
    refresh = (
        loads.where(F.col("succeeded") & (F.col("load_type") == FULL_REFRESH) & (F.col("n_rows") > 0))
        .groupBy("target_table")
        .agg(F.max_by(F.struct("delta_end_dt", "curr_batch_id", "closed_at"), F.struct("delta_end_dt", "curr_batch_id")).alias("fr"))
        .select(
            "target_table",
            F.col("fr.delta_end_dt").alias("fr_end"),
            F.col("fr.curr_batch_id").alias("fr_batch"),
            F.col("fr.closed_at").alias("fr_closed_at"),
        )
    )
    with_fr = loads.join(refresh, "target_table", "left")
    live = F.col("succeeded") & (
        F.col("fr_batch").isNull()
        | (F.col("curr_batch_id") == F.col("fr_batch"))
        | (F.col("delta_end_dt") > F.col("fr_end"))
    )
    return with_fr.withColumn("live", F.coalesce(live, F.lit(False))).withColumn(
        "superseded_by_closed_at",
        F.when(F.col("succeeded") & ~F.col("live"), F.col("fr_closed_at")),
    ).drop("fr_end", "fr_batch", "fr_closed_at")


def live_loads(batch_log: DataFrame, task_log: DataFrame, target_files: DataFrame) -> DataFrame:
    """The loads a reader of each target sees: ``target_table, delta_end_dt, curr_batch_id, n_files, n_rows``."""
    return load_states(batch_log, task_log, target_files).where("live").select(
        "target_table", "delta_end_dt", "curr_batch_id", "n_files", "n_rows"
    )


def vacuum_actions(
    batch_log: DataFrame,
    task_log: DataFrame,
    target_files: DataFrame,
    as_of: datetime,
    retention_hours: DataFrame | None = None,
    default_retention_hours: int = 168,
) -> DataFrame:
    """What vacuum does with every load at ``as_of``: ``live``, ``retained`` or ``removed``.

    A load is removed once its batch closed ``FAILED``, or once the live full refresh that
    superseded it was closed, longer ago than the retention. Loads of open or unknown batches are
    always retained. ``retention_hours`` optionally gives ``target_table, retention_hours``.
    """
    states = load_states(batch_log, task_log, target_files)
    if retention_hours is not None:
        states = states.join(retention_hours, "target_table", "left")
    else:
        states = states.withColumn("retention_hours", F.lit(None).cast("int"))
    hours = F.coalesce(F.col("retention_hours"), F.lit(default_retention_hours)).cast("bigint")
    cutoff = micros(ts_lit(as_of)) - hours * F.lit(3_600_000_000)
    failed_long_ago = (F.col("batch_status") == FAILED) & (micros("closed_at") < cutoff)
    superseded_long_ago = micros("superseded_by_closed_at") < cutoff
    action = (
        F.when(F.col("live"), F.lit("live"))
        .when(F.coalesce(failed_long_ago, F.lit(False)) | F.coalesce(superseded_long_ago, F.lit(False)), F.lit("removed"))
        .otherwise(F.lit("retained"))
    )
    return states.withColumn("action", action)


def next_window_starts(batch_log: DataFrame) -> DataFrame:
    """``batch_name, window_start``: where each name's next window starts.

    That is the latest window end among its batches currently ``SUCCESS``, or the epoch; failed,
    unclosed and repeated batches do not move it.
    """
    return (
        current_batches(batch_log)
        .groupBy("batch_name")
        .agg(F.max(F.when(F.col("status") == SUCCESS, F.col("window_end"))).alias("last_end"))
        .select("batch_name", F.coalesce("last_end", ts_lit(EPOCH)).alias("window_start"))
    )


def reconcile_with_files(task_log: DataFrame, target_files: DataFrame) -> DataFrame:
    """Per successful task: claimed source rows against the rows its target partition holds."""
    loads = target_loads(target_files).select(
        F.col("target_table"), F.col("curr_batch_id").alias("batch_id"), F.col("n_rows").alias("file_rows"),
        F.lit(True).alias("has_files"),
    )
    return (
        current_tasks(task_log)
        .where(F.col("status") == SUCCESS)
        .withColumn("target_table", table_name_of("target"))
        .join(loads, ["target_table", "batch_id"], "left")
        .select(
            "task_id",
            "batch_id",
            "target_table",
            "source_count",
            F.col("target_count").alias("ledger_target_count"),
            F.when(F.col("has_files").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("file_rows")).alias("file_rows"),
        )
        .withColumn("matched", F.coalesce(F.col("file_rows") == F.col("source_count"), F.lit(False)))
    )


def ledger_loads(batch_log: DataFrame, task_log: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """The loads the ledger itself describes, shaped like a target file listing (one row per load).

    A load written by this library is fully described by its task: the target, the batch (whose
    window end is the stamp) and the rows measured in the written partition (``target_count``).
    So which loads are live, and which vacuum may remove, can be decided from the ledger alone,
    without listing or opening the target's files; storage is touched only for the partitions that
    are then read or deleted.
    """
    windows = current_batches(batch_log).select("batch_id", _utc_stamp(F.col("window_end")).alias("delta_end_dt"))
    tasks = current_tasks(task_log)
    if targets is not None:
        tasks = tasks.where(F.col("target").isin(list(targets)))
    return tasks.join(windows, "batch_id").select(
        F.col("target").alias("path"),
        table_name_of("target").alias("target_table"),
        "delta_end_dt",
        F.col("batch_id").alias("curr_batch_id"),
        F.lit("ledger").alias("file_name"),
        F.col("target_count").alias("n_rows"),
        F.lit(0).cast("bigint").alias("length"),
        F.col("recorded_at").alias("written_at"),
    )


def _utc_stamp(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of an instant in UTC, independent of the session time zone."""
    m = micros(ts)
    day = F.floor(m / F.lit(86_400_000_000))
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))
    secs = F.floor(F.pmod(m, F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("bigint")
    return F.concat(
        F.date_format(date, "yyyyMMdd"),
        F.lpad((secs / 3600).cast("int").cast("string"), 2, "0"),
        F.lpad(((secs % 3600) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((secs % 60).cast("string"), 2, "0"),
    )
