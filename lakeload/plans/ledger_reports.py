"""Operator reports over the batch and task ledgers and the target file listing.

Each job takes ``(spark, tables_dir)``: the folder holding the landing-zone tables. Jobs that the
runbook pairs with a ledger step (opening or closing batches) also perform it, appending to a
ledger in the session's shared checkpoint folder, and return what they recorded.

Every ``*_SQL`` constant states the same result in plain SQL over the tables as views; the test
suite runs both and compares them.

The ledgers hold one row per batch or task event, so they grow with the number of runs, not with
the data loaded. Still, nothing here collects rows to the driver: per-key state is a hash
aggregate, joins are on ids, and the few windows partition by a batch or target name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import (
    FAILED,
    STARTED,
    SUCCESS,
    UTC,
    error_class,
    is_marker_name,
    micros,
    table_name_of,
    ts_lit,
)
from lakeload.operators.ledger import Ledger
from lakeload.operators.ledger_state import (
    current_batches,
    current_tasks,
    cut_at,
    live_loads,
    next_window_starts,
    reconcile_with_files,
    sum_or_null,
    vacuum_actions,
)
from lakeload.sources.tables import LandingTables, work_dir

# The landing-zone extract covers activity up to this instant; reports default to it as "now".
EXTRACT_END = datetime(2024, 4, 1, tzinfo=UTC)
# A batch still open this long after the extract end is considered stuck.
STUCK_AS_OF = datetime(2024, 4, 2, tzinfo=UTC)
STUCK_AFTER_HOURS = 24
# Publication cut-off used by the point-in-time read of the targets.
AS_OF_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)
DEFAULT_RETENTION_HOURS = 168

_CURRENT = """
  b  AS (SELECT DISTINCT * FROM batch_log),
  cb AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY seq DESC) = 1),
  t  AS (SELECT DISTINCT * FROM task_log),
  ct AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1)
"""


# --- open_batch --------------------------------------------------------------------------------


def open_batch(spark: SparkSession, tables_dir: str, now: datetime = EXTRACT_END) -> DataFrame:
    """Open the next batch of every batch name: its window runs from the last successful end to ``now``.

    A ``STARTED`` row with a new batch id is appended per name to a working copy of the ledger; the
    opened windows are returned as recorded.
    """
    tables = LandingTables(spark, tables_dir)
    ledger = Ledger(work_dir(spark, "ledger"), batch_history=tables.batch_log, task_history=tables.task_log)
    opened = ledger.open_batches(next_window_starts(tables.batch_log), now=now, run_by="lakeload")
    return opened.select("batch_name", "window_start", "window_end")


NEXT_WINDOW_PER_BATCH_NAME_SQL = f"""
WITH {_CURRENT}
SELECT batch_name,
       coalesce(max(window_end) FILTER (WHERE status = 'SUCCESS'), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       TIMESTAMPTZ '2024-04-01 00:00:00+00' AS window_end
FROM cb GROUP BY batch_name
"""


# --- upsert_task_status ------------------------------------------------------------------------


def upsert_task_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per task, as the append-only task ledger settles it."""
    tasks = current_tasks(LandingTables(spark, tables_dir).task_log)
    return tasks.select("task_id", "batch_id", "target", "status", "source_count", "target_count", "recorded_at")


CURRENT_TASK_STATUS_SQL = f"""
WITH {_CURRENT}
SELECT task_id, batch_id, target, status, source_count, target_count, recorded_at FROM ct
"""


# --- close_batch -------------------------------------------------------------------------------


def batch_outcomes(batch_log: DataFrame, task_log: DataFrame) -> DataFrame:
    """``batch_id, previous_status, status, recorded_status`` for every batch in the ledger.

    ``status`` is ``SUCCESS`` when every task of the batch is currently ``SUCCESS`` (a batch
    without tasks included), else ``FAILED``.
    """
    opened = batch_log.where(F.col("seq") == 1).groupBy("batch_id").agg(F.min("status").alias("previous_status"))
    task_ok = (
        current_tasks(task_log)
        .groupBy("batch_id")
        .agg(F.bool_and(F.coalesce(F.col("status") == SUCCESS, F.lit(False))).alias("all_ok"))
    )
    return (
        current_batches(batch_log)
        .select("batch_id", F.col("status").alias("recorded_status"))
        .join(opened, "batch_id", "left")
        .join(task_ok, "batch_id", "left")
        .select(
            "batch_id",
            "previous_status",
            F.when(F.coalesce("all_ok", F.lit(True)), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
            "recorded_status",
        )
    )


def close_batch(spark: SparkSession, tables_dir: str, now: datetime = EXTRACT_END) -> DataFrame:
    """Settle every batch's outcome from its tasks, and record the close of batches still open.

    The outcome chooses what follows a batch: a rollback when ``FAILED``, a vacuum when ``SUCCESS``.
    A closing row is appended once, only for batches whose current row is ``STARTED``.
    """
    tables = LandingTables(spark, tables_dir)
    outcomes = batch_outcomes(tables.batch_log, tables.task_log)
    ledger = Ledger(work_dir(spark, "ledger"), batch_history=tables.batch_log, task_history=tables.task_log)
    ledger.close_batches(outcomes.where(F.col("recorded_status") == STARTED).select("batch_id", "status"), now=now)
    return outcomes


BATCH_OUTCOME_SQL = f"""
WITH {_CURRENT},
  opened AS (SELECT batch_id, min(status) AS previous_status FROM b WHERE seq = 1 GROUP BY batch_id),
  ok AS (SELECT batch_id, bool_and(coalesce(status = 'SUCCESS', false)) AS all_ok FROM ct GROUP BY batch_id)
SELECT cb.batch_id, opened.previous_status,
       CASE WHEN coalesce(ok.all_ok, true) THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       cb.status AS recorded_status
FROM cb LEFT JOIN opened USING (batch_id) LEFT JOIN ok USING (batch_id)
"""


# --- reconcile_counts --------------------------------------------------------------------------


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare, per successful task, the rows the ledger claims with the rows in its target partition."""
    tables = LandingTables(spark, tables_dir)
    return reconcile_with_files(tables.task_log, tables.target_files)


RECONCILE_COUNTS_SQL = f"""
WITH {_CURRENT},
  f AS (SELECT target_table, curr_batch_id AS batch_id,
               CASE WHEN count(*) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND n_rows IS NULL) > 0 THEN NULL
                    ELSE coalesce(sum(n_rows) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\'), 0) END AS file_rows
        FROM target_files GROUP BY ALL)
SELECT ct.task_id, ct.batch_id, split_part(ct.target, '/', -1) AS target_table, ct.source_count,
       ct.target_count AS ledger_target_count,
       CASE WHEN f.batch_id IS NULL THEN 0 ELSE f.file_rows END AS file_rows,
       coalesce((CASE WHEN f.batch_id IS NULL THEN 0 ELSE f.file_rows END) = ct.source_count, false) AS matched
FROM ct LEFT JOIN f ON f.target_table = split_part(ct.target, '/', -1) AND f.batch_id = ct.batch_id
WHERE ct.status = 'SUCCESS'
"""


# --- batch_history_report ----------------------------------------------------------------------


def batch_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per batch: window, current status, open and close times, task outcomes, rows loaded."""
    tables = LandingTables(spark, tables_dir)
    bl, tl = tables.batch_log, tables.task_log
    times = bl.groupBy("batch_id").agg(
        F.min(F.when(F.col("seq") == 1, F.col("recorded_at"))).alias("opened_at"),
        F.min(F.when(F.col("seq") == 2, F.col("recorded_at"))).alias("closed_at"),
    )
    tasks = (
        current_tasks(tl)
        .groupBy("batch_id")
        .agg(
            F.count("task_id").alias("n_tasks"),
            F.count_if(F.col("status") == SUCCESS).alias("n_success"),
            F.count_if(F.col("status") == FAILED).alias("n_failed"),
            F.sum(F.when(F.col("status") == SUCCESS, F.col("source_count"))).alias("rows_loaded"),
        )
    )
    return (
        current_batches(bl)
        .join(times, "batch_id", "left")
        .join(tasks, "batch_id", "left")
        .select(
            "batch_id",
            "batch_name",
            "window_start",
            "window_end",
            "status",
            "opened_at",
            "closed_at",
            F.coalesce("n_tasks", F.lit(0)).cast("bigint").alias("n_tasks"),
            F.coalesce("n_success", F.lit(0)).cast("bigint").alias("n_success"),
            F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        )
    )


BATCH_HISTORY_SQL = f"""
WITH {_CURRENT},
  times AS (SELECT batch_id, min(recorded_at) FILTER (WHERE seq = 1) AS opened_at,
                   min(recorded_at) FILTER (WHERE seq = 2) AS closed_at FROM b GROUP BY batch_id),
  tk AS (SELECT batch_id, count(*) AS n_tasks, count(*) FILTER (WHERE status = 'SUCCESS') AS n_success,
                count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
                sum(source_count) FILTER (WHERE status = 'SUCCESS') AS rows_loaded FROM ct GROUP BY batch_id)
SELECT cb.batch_id, cb.batch_name, cb.window_start, cb.window_end, cb.status, times.opened_at, times.closed_at,
       coalesce(tk.n_tasks, 0)::BIGINT AS n_tasks, coalesce(tk.n_success, 0)::BIGINT AS n_success,
       coalesce(tk.n_failed, 0)::BIGINT AS n_failed, coalesce(tk.rows_loaded, 0)::BIGINT AS rows_loaded
FROM cb LEFT JOIN times USING (batch_id) LEFT JOIN tk USING (batch_id)
"""


# --- ledger_duplicate_report -------------------------------------------------------------------


def ledger_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows written more than once, comparing all columns, with how often each occurs."""
    tables = LandingTables(spark, tables_dir)

    def copies(df: DataFrame, ledger: str, task_id) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .where(F.col("count") > 1)
            .select(
                F.lit(ledger).alias("ledger"),
                "batch_id",
                "seq",
                task_id.alias("task_id"),
                F.col("count").alias("copies"),
            )
        )

    return copies(tables.batch_log, "batch_log", F.lit(None).cast("bigint")).unionByName(
        copies(tables.task_log, "task_log", F.col("task_id"))
    )


# Copies are rows equal in every column, so the grouping lists every column.
LEDGER_DUPLICATES_SQL = """
SELECT 'batch_log' AS ledger, batch_id, seq, NULL::BIGINT AS task_id, copies FROM (
  SELECT batch_id, seq, count(*) AS copies FROM batch_log
  GROUP BY batch_id, seq, batch_name, batch_desc, run_by, status, window_start, window_end, recorded_at
  HAVING count(*) > 1)
UNION ALL
SELECT 'task_log', batch_id, seq, task_id, copies FROM (
  SELECT batch_id, seq, task_id, count(*) AS copies FROM task_log
  GROUP BY batch_id, seq, task_id, source, target, task_name, status, load_type, source_system, source_database,
           key_column, target_system, target_database, source_count, target_count, error, recorded_at
  HAVING count(*) > 1)
"""


# --- window_gap_check --------------------------------------------------------------------------


def window_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful windows of a batch name that do not start where the previous one ended."""
    ok = current_batches(LandingTables(spark, tables_dir).batch_log).where(F.col("status") == SUCCESS)
    w = Window.partitionBy("batch_name").orderBy("window_end", "batch_id")
    return (
        ok.withColumn("prev_window_end", F.lag("window_end").over(w))
        .where(F.col("prev_window_end").isNotNull() & (F.col("window_start") != F.col("prev_window_end")))
        .select(
            "batch_name",
            "batch_id",
            "window_start",
            "prev_window_end",
            F.when(F.col("window_start") > F.col("prev_window_end"), F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
        )
    )


WINDOW_GAPS_SQL = f"""
WITH {_CURRENT},
  ok AS (SELECT batch_name, batch_id, window_start,
                lag(window_end) OVER (PARTITION BY batch_name ORDER BY window_end, batch_id) AS prev_window_end
         FROM cb WHERE status = 'SUCCESS')
SELECT batch_name, batch_id, window_start, prev_window_end,
       CASE WHEN window_start > prev_window_end THEN 'gap' ELSE 'overlap' END AS kind
FROM ok WHERE prev_window_end IS NOT NULL AND window_start <> prev_window_end
"""


# --- stuck_batches -----------------------------------------------------------------------------


def stuck_batches(
    spark: SparkSession, tables_dir: str, as_of: datetime = STUCK_AS_OF, after_hours: int = STUCK_AFTER_HOURS
) -> DataFrame:
    """Batches left open by a crashed run for longer than ``after_hours``, with their open tasks."""
    tables = LandingTables(spark, tables_dir)
    opened = tables.batch_log.groupBy("batch_id").agg(F.min("recorded_at").alias("opened_at"))
    open_tasks = (
        current_tasks(tables.task_log)
        .groupBy("batch_id")
        .agg(F.count_if(F.col("status") == STARTED).cast("bigint").alias("open_tasks"))
    )
    cutoff = micros(ts_lit(as_of)) - F.lit(after_hours * 3_600_000_000)
    return (
        current_batches(tables.batch_log)
        .where(F.col("status") == STARTED)
        .join(opened, "batch_id")
        .where(micros("opened_at") < cutoff)
        .join(open_tasks, "batch_id", "left")
        .select("batch_id", "batch_name", "opened_at", F.coalesce("open_tasks", F.lit(0)).cast("bigint").alias("open_tasks"))
    )


STUCK_BATCHES_SQL = f"""
WITH {_CURRENT},
  opened AS (SELECT batch_id, min(recorded_at) AS opened_at FROM b GROUP BY batch_id),
  ot AS (SELECT batch_id, count(*) FILTER (WHERE status = 'STARTED') AS open_tasks FROM ct GROUP BY batch_id)
SELECT cb.batch_id, cb.batch_name, opened.opened_at, coalesce(ot.open_tasks, 0)::BIGINT AS open_tasks
FROM cb JOIN opened USING (batch_id) LEFT JOIN ot USING (batch_id)
WHERE cb.status = 'STARTED' AND opened.opened_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""


# --- failed_task_summary -----------------------------------------------------------------------


def failed_task_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed loads by target table and error class, for triage."""
    return (
        current_tasks(LandingTables(spark, tables_dir).task_log)
        .where(F.col("status") == FAILED)
        .groupBy(table_name_of("target").alias("target_table"), error_class("error").alias("error_class"))
        .agg(
            F.count("task_id").alias("n_tasks"),
            F.countDistinct("batch_id").alias("n_batches"),
            F.min("recorded_at").alias("first_failed_at"),
            F.max("recorded_at").alias("last_failed_at"),
        )
    )


FAILED_TASKS_BY_ERROR_SQL = f"""
WITH {_CURRENT}
SELECT split_part(target, '/', -1) AS target_table,
       CASE WHEN regexp_matches(error, '^[^\\[]*\\[[^\\]]*\\]') THEN regexp_extract(error, '^[^\\[]*\\[([^\\]]*)\\]', 1)
            ELSE 'OTHER' END AS error_class,
       count(*) AS n_tasks, count(DISTINCT batch_id) AS n_batches,
       min(recorded_at) AS first_failed_at, max(recorded_at) AS last_failed_at
FROM ct WHERE status = 'FAILED' GROUP BY ALL
"""


# --- task_duration_report ----------------------------------------------------------------------


def task_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long loads take per task name, from the STARTED row to the final row."""
    tl = LandingTables(spark, tables_dir).task_log
    timed = (
        tl.groupBy("task_id")
        .agg(
            F.max("task_name").alias("task_name"),
            F.min(F.when(F.col("seq") == 1, micros("recorded_at"))).alias("t1"),
            F.min(F.when(F.col("seq") == 2, micros("recorded_at"))).alias("t2"),
        )
        .where(F.col("t1").isNotNull() & F.col("t2").isNotNull())
        .withColumn("seconds", (F.col("t2") - F.col("t1")).cast("double") / 1e6)
    )
    return timed.groupBy("task_name").agg(
        F.count("task_id").alias("n_tasks"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


TASK_DURATIONS_SQL = """
WITH t AS (SELECT task_id, max(task_name) AS task_name,
                  min(epoch_us(recorded_at)) FILTER (WHERE seq = 1) AS t1,
                  min(epoch_us(recorded_at)) FILTER (WHERE seq = 2) AS t2
           FROM task_log GROUP BY task_id)
SELECT task_name, count(*) AS n_tasks, avg((t2 - t1) / 1e6) AS avg_seconds, max((t2 - t1) / 1e6) AS max_seconds
FROM t WHERE t1 IS NOT NULL AND t2 IS NOT NULL GROUP BY task_name
"""


# --- latest_task_per_target --------------------------------------------------------------------


def latest_task_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target, its most recent successful load and that load's size."""
    ok = current_tasks(LandingTables(spark, tables_dir).task_log).where(F.col("status") == SUCCESS)
    return (
        ok.groupBy("target")
        .agg(
            F.max_by(
                F.struct("batch_id", "task_id", "source_count", F.col("recorded_at").alias("finished_at")),
                F.struct("recorded_at", "task_id"),
            ).alias("r")
        )
        .select("target", "r.batch_id", "r.task_id", "r.source_count", "r.finished_at")
    )


LATEST_SUCCESS_PER_TARGET_SQL = f"""
WITH {_CURRENT}
SELECT target, batch_id, task_id, source_count, recorded_at AS finished_at
FROM ct WHERE status = 'SUCCESS'
QUALIFY row_number() OVER (PARTITION BY target ORDER BY recorded_at DESC, task_id DESC) = 1
"""


# --- restart_plan ------------------------------------------------------------------------------


def restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch name: where the next window starts and what must be undone before it runs."""
    tables = LandingTables(spark, tables_dir)
    starts = next_window_starts(tables.batch_log).withColumnRenamed("window_start", "next_window_start")
    cur = current_batches(tables.batch_log).join(starts, "batch_name")
    undo = cur.where(F.col("status").isin(FAILED, STARTED) & (F.col("window_end") > F.col("next_window_start")))
    files = tables.target_files.groupBy(F.col("curr_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("n"))
    per_name = (
        undo.join(files, "batch_id", "left")
        .groupBy("batch_name")
        .agg(F.count("batch_id").alias("n_to_undo"), F.sum("n").alias("files_to_remove"))
    )
    unclosed = cur.groupBy("batch_name").agg(F.count_if(F.col("status") == STARTED).alias("n_unclosed"))
    return (
        starts.join(unclosed, "batch_name", "left")
        .join(per_name, "batch_name", "left")
        .select(
            "batch_name",
            "next_window_start",
            F.coalesce("n_unclosed", F.lit(0)).cast("bigint").alias("n_unclosed"),
            F.coalesce("n_to_undo", F.lit(0)).cast("bigint").alias("n_to_undo"),
            F.coalesce("files_to_remove", F.lit(0)).cast("bigint").alias("files_to_remove"),
        )
    )


RESTART_PLAN_SQL = f"""
WITH {_CURRENT},
  s AS (SELECT batch_name,
               coalesce(max(window_end) FILTER (WHERE status = 'SUCCESS'), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS nws,
               count(*) FILTER (WHERE status = 'STARTED') AS n_unclosed
        FROM cb GROUP BY batch_name),
  u AS (SELECT cb.batch_name, cb.batch_id FROM cb JOIN s USING (batch_name)
        WHERE cb.status IN ('FAILED', 'STARTED') AND cb.window_end > s.nws),
  f AS (SELECT u.batch_name, count(*) AS n FROM u JOIN target_files tf ON tf.curr_batch_id = u.batch_id GROUP BY 1),
  un AS (SELECT batch_name, count(*) AS n_to_undo FROM u GROUP BY 1)
SELECT s.batch_name, s.nws AS next_window_start, s.n_unclosed::BIGINT AS n_unclosed,
       coalesce(un.n_to_undo, 0)::BIGINT AS n_to_undo, coalesce(f.n, 0)::BIGINT AS files_to_remove
FROM s LEFT JOIN un USING (batch_name) LEFT JOIN f USING (batch_name)
"""


# --- read_target and read_target_as_of ---------------------------------------------------------


def read_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loads each target currently publishes, per the ledger: what a reader of the target sees."""
    tables = LandingTables(spark, tables_dir)
    return live_loads(tables.batch_log, tables.task_log, tables.target_files)


def read_target_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF_CUTOFF) -> DataFrame:
    """The loads each target published at ``as_of``, ignoring ledger rows recorded later."""
    tables = LandingTables(spark, tables_dir)
    return live_loads(cut_at(tables.batch_log, as_of), cut_at(tables.task_log, as_of), tables.target_files)


def _live_loads_sql(batch_log: str, task_log: str) -> str:
    return f"""
WITH b AS (SELECT DISTINCT * FROM {batch_log}),
  cb AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY seq DESC) = 1),
  t AS (SELECT DISTINCT * FROM {task_log}),
  ct AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1),
  tk AS (SELECT batch_id, split_part(target, '/', -1) AS target_table,
                arg_max(status, task_id) AS task_status, arg_max(load_type, task_id) AS load_type
         FROM ct GROUP BY ALL),
  l AS (SELECT target_table, curr_batch_id, max(delta_end_dt) AS delta_end_dt,
               count(*) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\') AS n_files,
               CASE WHEN count(*) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND n_rows IS NULL) > 0 THEN NULL
                    ELSE coalesce(sum(n_rows) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\'), 0) END AS n_rows
        FROM target_files GROUP BY ALL),
  s AS (SELECT l.*, tk.load_type,
               coalesce(cb.status = 'SUCCESS' AND tk.task_status = 'SUCCESS', false) AS succeeded
        FROM l LEFT JOIN cb ON cb.batch_id = l.curr_batch_id
               LEFT JOIN tk ON tk.batch_id = l.curr_batch_id AND tk.target_table = l.target_table),
  fr AS (SELECT target_table, delta_end_dt AS fr_end, curr_batch_id AS fr_batch FROM s
         WHERE succeeded AND load_type = 'FULL_REFRESH' AND n_rows > 0
         QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY delta_end_dt DESC, curr_batch_id DESC) = 1)
SELECT s.target_table, s.delta_end_dt, s.curr_batch_id, s.n_files::BIGINT AS n_files, s.n_rows::BIGINT AS n_rows
FROM s LEFT JOIN fr USING (target_table)
WHERE s.succeeded AND (fr.fr_batch IS NULL OR s.curr_batch_id = fr.fr_batch OR s.delta_end_dt > fr.fr_end)
"""


LIVE_LOADS_SQL = _live_loads_sql("batch_log", "task_log")
LIVE_LOADS_AS_OF_SQL = _live_loads_sql(
    "(SELECT * FROM batch_log WHERE recorded_at < TIMESTAMPTZ '2024-03-01 00:00:00+00')",
    "(SELECT * FROM task_log WHERE recorded_at < TIMESTAMPTZ '2024-03-01 00:00:00+00')",
)


# --- target_partition_listing ------------------------------------------------------------------


def target_partition_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition under the target roots with its size and the state of the batch that wrote it."""
    tables = LandingTables(spark, tables_dir)
    data = ~is_marker_name("file_name")
    parts = tables.target_files.groupBy("target_table", "delta_end_dt", "curr_batch_id").agg(
        F.count_if(data).cast("bigint").alias("n_files"),
        sum_or_null(F.col("n_rows"), data).alias("n_rows"),
        F.sum("length").cast("bigint").alias("bytes"),
    )
    status = current_batches(tables.batch_log).select(F.col("batch_id").alias("curr_batch_id"), F.col("status"))
    return parts.join(status, "curr_batch_id", "left").select(
        "target_table", "delta_end_dt", "curr_batch_id", "n_files", "n_rows", "bytes",
        F.coalesce("status", F.lit("UNKNOWN")).alias("batch_status"),
    )


TARGET_PARTITIONS_SQL = f"""
WITH {_CURRENT},
  p AS (SELECT target_table, delta_end_dt, curr_batch_id,
               count(*) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\') AS n_files,
               CASE WHEN count(*) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND n_rows IS NULL) > 0 THEN NULL
                    ELSE coalesce(sum(n_rows) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\'), 0) END AS n_rows,
               sum(length) AS bytes
        FROM target_files GROUP BY ALL)
SELECT p.target_table, p.delta_end_dt, p.curr_batch_id, p.n_files::BIGINT AS n_files, p.n_rows::BIGINT AS n_rows,
       p.bytes::BIGINT AS bytes, coalesce(cb.status, 'UNKNOWN') AS batch_status
FROM p LEFT JOIN cb ON cb.batch_id = p.curr_batch_id
"""


# --- rollback_batch ----------------------------------------------------------------------------


def rollback_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loads a rollback of the failed batches removes, from every target, with their files and rows.

    The deletion itself is ``lakeload.operators.maintenance.rollback_batch``, run by a batch when it
    fails; this job sizes it from the target file listing.
    """
    tables = LandingTables(spark, tables_dir)
    failed = current_batches(tables.batch_log).where(F.col("status") == FAILED).select(
        F.col("batch_id").alias("curr_batch_id")
    )
    data = ~is_marker_name("file_name")
    return (
        tables.target_files.join(failed, "curr_batch_id", "left_semi")
        .groupBy("target_table", "curr_batch_id")
        .agg(F.count(F.lit(1)).alias("files_removed"), sum_or_null(F.col("n_rows"), data).alias("rows_removed"))
    )


ROLLBACK_PLAN_SQL = f"""
WITH {_CURRENT}
SELECT target_table, curr_batch_id, count(*) AS files_removed,
       (CASE WHEN count(*) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND n_rows IS NULL) > 0 THEN NULL
             ELSE coalesce(sum(n_rows) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\'), 0) END)::BIGINT AS rows_removed
FROM target_files WHERE curr_batch_id IN (SELECT batch_id FROM cb WHERE status = 'FAILED')
GROUP BY ALL
"""


# --- vacuum_retention and storage_reclaim_estimate ---------------------------------------------


def _retention(tables: LandingTables) -> DataFrame:
    return tables.load_specs.groupBy("target_table").agg(F.max("retention_hours").alias("retention_hours"))


def vacuum_retention(spark: SparkSession, tables_dir: str, as_of: datetime = EXTRACT_END) -> DataFrame:
    """Per load: ``live``, kept for retention (``retained``), or ``removed`` by vacuum at ``as_of``."""
    tables = LandingTables(spark, tables_dir)
    return vacuum_actions(
        tables.batch_log, tables.task_log, tables.target_files, as_of, _retention(tables), DEFAULT_RETENTION_HOURS
    ).select("target_table", "curr_batch_id", "action")


def storage_reclaim_estimate(spark: SparkSession, tables_dir: str, as_of: datetime = EXTRACT_END) -> DataFrame:
    """Per target: bytes live, kept for retention, and reclaimable by a vacuum at ``as_of``."""
    tables = LandingTables(spark, tables_dir)
    actions = vacuum_actions(
        tables.batch_log, tables.task_log, tables.target_files, as_of, _retention(tables), DEFAULT_RETENTION_HOURS
    )

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("action") == kind, F.col("bytes"))), F.lit(0)).cast("bigint")

    return actions.groupBy("target_table").agg(
        total("live").alias("live_bytes"), total("retained").alias("retained_bytes"), total("removed").alias("removed_bytes")
    )


def _vacuum_sql() -> str:
    return f"""
WITH {_CURRENT},
  closes AS (SELECT batch_id, min(recorded_at) AS closed_at FROM b WHERE seq = 2 GROUP BY batch_id),
  tk AS (SELECT batch_id, split_part(target, '/', -1) AS target_table,
                arg_max(status, task_id) AS task_status, arg_max(load_type, task_id) AS load_type
         FROM ct GROUP BY ALL),
  l AS (SELECT target_table, curr_batch_id, max(delta_end_dt) AS delta_end_dt, sum(length) AS bytes,
               CASE WHEN count(*) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND n_rows IS NULL) > 0 THEN NULL
                    ELSE coalesce(sum(n_rows) FILTER (WHERE file_name NOT LIKE '\\_%' ESCAPE '\\'), 0) END AS n_rows
        FROM target_files GROUP BY ALL),
  s AS (SELECT l.*, tk.load_type, cb.status AS batch_status, closes.closed_at,
               coalesce(cb.status = 'SUCCESS' AND tk.task_status = 'SUCCESS', false) AS succeeded
        FROM l LEFT JOIN cb ON cb.batch_id = l.curr_batch_id
               LEFT JOIN closes ON closes.batch_id = l.curr_batch_id
               LEFT JOIN tk ON tk.batch_id = l.curr_batch_id AND tk.target_table = l.target_table),
  fr AS (SELECT target_table, delta_end_dt AS fr_end, curr_batch_id AS fr_batch, closed_at AS fr_closed_at FROM s
         WHERE succeeded AND load_type = 'FULL_REFRESH' AND n_rows > 0
         QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY delta_end_dt DESC, curr_batch_id DESC) = 1),
  ret AS (SELECT target_table, max(retention_hours) AS h FROM load_specs GROUP BY 1),
  v AS (SELECT s.*, coalesce(ret.h, 168) AS h,
               coalesce(s.succeeded AND (fr.fr_batch IS NULL OR s.curr_batch_id = fr.fr_batch OR s.delta_end_dt > fr.fr_end), false) AS live,
               fr.fr_closed_at
        FROM s LEFT JOIN fr USING (target_table) LEFT JOIN ret USING (target_table)),
  a AS (SELECT target_table, curr_batch_id, bytes,
               CASE WHEN live THEN 'live'
                    WHEN (batch_status = 'FAILED' AND epoch_us(closed_at) < epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - h * 3600000000)
                      OR (succeeded AND epoch_us(fr_closed_at) < epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - h * 3600000000)
                    THEN 'removed' ELSE 'retained' END AS action
        FROM v)
"""


VACUUM_ACTIONS_SQL = _vacuum_sql() + "SELECT target_table, curr_batch_id, action FROM a"
RECLAIMABLE_BYTES_SQL = _vacuum_sql() + """
SELECT target_table,
       coalesce(sum(bytes) FILTER (WHERE action = 'live'), 0)::BIGINT AS live_bytes,
       coalesce(sum(bytes) FILTER (WHERE action = 'retained'), 0)::BIGINT AS retained_bytes,
       coalesce(sum(bytes) FILTER (WHERE action = 'removed'), 0)::BIGINT AS removed_bytes
FROM a GROUP BY target_table
"""


# --- orphan_target_files -----------------------------------------------------------------------


def orphan_target_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files under the target roots that no ledger entry accounts for."""
    tables = LandingTables(spark, tables_dir)
    batch_ids = tables.batch_log.select(F.col("batch_id").alias("curr_batch_id"), F.lit(True).alias("has_batch")).distinct()
    task_keys = tables.task_log.select(
        F.col("batch_id").alias("curr_batch_id"), table_name_of("target").alias("target_table"), F.lit(True).alias("has_task")
    ).distinct()
    return (
        tables.target_files.join(batch_ids, "curr_batch_id", "left")
        .join(task_keys, ["curr_batch_id", "target_table"], "left")
        .withColumn(
            "reason",
            F.when(F.col("has_batch").isNull(), F.lit("no_batch")).when(F.col("has_task").isNull(), F.lit("no_task")),
        )
        .where(F.col("reason").isNotNull())
        .select("path", "target_table", "curr_batch_id", "reason")
    )


ORPHAN_FILES_SQL = """
SELECT path, target_table, curr_batch_id,
       CASE WHEN curr_batch_id NOT IN (SELECT batch_id FROM batch_log) THEN 'no_batch' ELSE 'no_task' END AS reason
FROM target_files tf
WHERE curr_batch_id NOT IN (SELECT batch_id FROM batch_log)
   OR NOT EXISTS (SELECT 1 FROM task_log t WHERE t.batch_id = tf.curr_batch_id
                  AND split_part(t.target, '/', -1) = tf.target_table)
"""


# --- load_volume_anomaly -----------------------------------------------------------------------


def load_volume_anomaly(
    spark: SparkSession, tables_dir: str, threshold: float = 3.5, min_history: int = 4
) -> DataFrame:
    """Flag successful loads whose row volume is far from the usual volume of their target.

    Volume is rows per hour of the load window, so a catch-up window of several days is not
    flagged for being long. The usual volume is the median over the target's successful loads and
    the spread its median absolute deviation, both from ``percentile_approx`` (bounded memory per
    target, however many loads it has). A load is flagged when its robust z-score exceeds
    ``threshold`` and the target has at least ``min_history`` loads to learn from.
    """
    tables = LandingTables(spark, tables_dir)
    return score_load_volumes(tables.batch_log, tables.task_log, threshold, min_history)


def score_load_volumes(
    batch_log: DataFrame, task_log: DataFrame, threshold: float = 3.5, min_history: int = 4
) -> DataFrame:
    """Robust z-score of each successful load's rows per window hour against its target's median."""
    windows = current_batches(batch_log).select("batch_id", "window_start", "window_end")
    loads = (
        current_tasks(task_log)
        .where(F.col("status") == SUCCESS)
        .join(windows, "batch_id")
        .withColumn("target_table", table_name_of("target"))
        .withColumn("window_hours", (micros("window_end") - micros("window_start")).cast("double") / 3.6e9)
        .withColumn(
            "rows_per_hour",
            F.when(F.col("window_hours") > 0, F.col("source_count") / F.col("window_hours")),
        )
    )
    typical = loads.groupBy("target_table").agg(
        F.percentile_approx("rows_per_hour", 0.5, 10_000).alias("median_rate"),
        F.count("task_id").alias("n_history"),
    )
    spread = (
        loads.join(typical, "target_table")
        .withColumn("abs_dev", F.abs(F.col("rows_per_hour") - F.col("median_rate")))
        .groupBy("target_table")
        .agg(F.percentile_approx("abs_dev", 0.5, 10_000).alias("mad_rate"))
    )
    scored = (
        loads.join(typical, "target_table")
        .join(spread, "target_table")
        .withColumn(
            "robust_z",
            # Equal volumes leave no spread; then a tenth of the usual volume counts as the spread.
            0.6745
            * (F.col("rows_per_hour") - F.col("median_rate"))
            / F.greatest(F.col("mad_rate"), F.when(F.col("mad_rate") > 0, 0.0).otherwise(0.1 * F.col("median_rate")), F.lit(1e-9)),
        )
    )
    return scored.select(
        "task_id",
        "batch_id",
        "target_table",
        "window_end",
        "source_count",
        "rows_per_hour",
        "median_rate",
        "robust_z",
        ((F.abs("robust_z") > threshold) & (F.col("n_history") >= min_history)).alias("is_anomaly"),
        F.when(F.col("n_history") < min_history, "too little history").otherwise("scored").alias("state"),
    )


# --- target_freshness --------------------------------------------------------------------------


def stamp_instant(stamp: Column) -> Column:
    """The UTC instant of a 14-digit ``yyyyMMddHHmmss`` stamp, whatever the session time zone."""
    return F.try_make_timestamp(
        *[F.substring(stamp, start, length).try_cast("int") for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))],
        F.lit("UTC"),
    )


def target_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each configured target's published data lags behind what has landed for it.

    Per ``load_specs`` row: the newest stamp among the target's live loads, the newest data file
    landed for its source, how many data file versions landed at or after that stamp (waiting for
    the next load), and the lag in hours between the two. A target with no live load has a null
    stamp and counts every landed file as waiting.
    """
    tables = LandingTables(spark, tables_dir)
    live = live_loads(tables.batch_log, tables.task_log, tables.target_files).groupBy("target_table").agg(
        F.max("delta_end_dt").alias("latest_stamp")
    )
    specs = tables.load_specs.select("container_key", "source_table", "target_table").join(live, "target_table", "left")
    data = tables.staged_files.where(
        ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".") & (F.col("length") > 0)
    ).select("container_key", "source_table", "mtime")
    published = stamp_instant(F.col("latest_stamp"))
    joined = specs.withColumn("published_at", published).join(data, ["container_key", "source_table"], "left")
    waiting = F.col("mtime").isNotNull() & (F.col("published_at").isNull() | (F.col("mtime") >= F.col("published_at")))
    return joined.groupBy("target_table", "source_table", "latest_stamp", "published_at").agg(
        F.max("mtime").alias("latest_landed"),
        F.count_if(waiting).cast("bigint").alias("files_waiting"),
    ).select(
        "target_table",
        "source_table",
        "latest_stamp",
        "latest_landed",
        "files_waiting",
        ((micros("latest_landed") - micros("published_at")).cast("double") / 3.6e9).alias("lag_hours"),
    )


TARGET_FRESHNESS_SQL = f"""
WITH live AS ({_live_loads_sql("batch_log", "task_log")}),
  lt AS (SELECT target_table, max(delta_end_dt) AS latest_stamp FROM live GROUP BY 1),
  sp AS (SELECT s.container_key, s.source_table, s.target_table, lt.latest_stamp,
                make_timestamptz(CAST(substr(lt.latest_stamp, 1, 4) AS BIGINT), CAST(substr(lt.latest_stamp, 5, 2) AS BIGINT),
                                 CAST(substr(lt.latest_stamp, 7, 2) AS BIGINT), CAST(substr(lt.latest_stamp, 9, 2) AS BIGINT),
                                 CAST(substr(lt.latest_stamp, 11, 2) AS BIGINT), CAST(substr(lt.latest_stamp, 13, 2) AS DOUBLE),
                                 'UTC') AS published_at
         FROM load_specs s LEFT JOIN lt USING (target_table)),
  d AS (SELECT container_key, source_table, mtime FROM staged_files
        WHERE file_name NOT LIKE '\\_%' ESCAPE '\\' AND file_name NOT LIKE '.%' AND length > 0)
SELECT sp.target_table, sp.source_table, sp.latest_stamp, max(d.mtime) AS latest_landed,
       count(d.mtime) FILTER (WHERE sp.published_at IS NULL OR d.mtime >= sp.published_at) AS files_waiting,
       (epoch_us(max(d.mtime)) - epoch_us(sp.published_at)) / 3.6e9 AS lag_hours
FROM sp LEFT JOIN d USING (container_key, source_table)
GROUP BY sp.target_table, sp.source_table, sp.latest_stamp, sp.published_at
"""
