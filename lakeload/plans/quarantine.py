"""Replaying quarantined lines once data stewards have corrected them.

A quarantine is a folder with one table for each replay: every line that was still open, and what became of it. Lines
without a correction keep waiting, and those whose correction is faulty too stay rejected; both are open for the next
replay. Corrected lines are appended to their source's target as a load of their own. The ledger decides which replay
counts: a replay that broke off leaves the quarantine and the targets as they were, and a second one adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.columns import APPEND, EPOCH, STARTED, SUCCESS, field_of, normalized_names, stamp_text, utc
from lakeload.operators.ledger import Batch, Ledger, TaskRecord
from lakeload.operators.maintenance import rollback_batch
from lakeload.operators.schema import evolve_schema, schema_from_json, schema_to_json
from lakeload.operators.selection import data_files
from lakeload.operators.stamp import SOURCE_COLUMN, source_key, stamp_batch
from lakeload.operators.targets import read_partitions, write_append_partitioned
from lakeload.plans.staging_reports import is_amount, is_utc_time
from lakeload.sources.discovery import table_root
from lakeload.sources.tables import LandingTables, work_dir

REPLAY = "quarantine_replay"
WAITING, REJECTED, DROPPED, RELOADED = "waiting", "rejected", "dropped", "reloaded"
LINES = "source_table string, file_id bigint, columns array<string>, line array<string>, outcome string, fields array<string>"

#: Tells whether a line (source_table, columns, fields) must be set aside.
Fault = Callable[[Column, Column, Column], Column]


def set_aside(lines: DataFrame, quarantine: str) -> None:
    """Start a quarantine with faulty lines: ``source_table, file_id, columns, fields``, repeats kept."""
    waiting = lines.select("source_table", "file_id", "columns", F.col("fields").alias("line"), F.lit(WAITING).alias("outcome"))
    waiting.withColumn("fields", F.lit(None).cast("array<string>")).write.parquet(f"{quarantine}/replay_0")


def _as_text(fields: Column | str) -> Column:
    """A line as one text, so that lines are equal element by element and nulls equal each other."""
    return F.to_json(fields)


def replay(spark: SparkSession, quarantine: str, fixes: DataFrame, fault: Fault, targets: Mapping[str, str], ledger: Ledger, now: datetime) -> DataFrame:
    """Apply corrections to the open lines and append the corrected ones to their targets.

    ``fixes`` has ``fix_id, file_id, bad_fields, fixed_fields, fixed_at``. One stands for all equal lines of its file; of
    several, the last counts. ``fixed_fields`` null drops the line. Returns the quarantine's new table.
    """
    now = utc(now).replace(microsecond=0)
    done = ledger.batches().where((F.col("batch_name") == REPLAY) & (F.col("status") == SUCCESS)).agg(F.max("batch_id")).first()[0]
    held = spark.read.schema(LINES).parquet(f"{quarantine}/replay_{done or 0}").where(F.col("outcome").isin(WAITING, REJECTED))
    last = F.max_by(F.struct("fixed_fields"), F.struct("fixed_at", "fix_id")).alias("fix")
    latest = fixes.groupBy("file_id", _as_text("bad_fields").alias("text")).agg(last)
    fixed = F.col("fix.fixed_fields")
    outcome = (
        F.when(F.col("fix").isNull(), WAITING)
        .when(fixed.isNull(), DROPPED)
        .when(fault(F.col("source_table"), F.col("columns"), fixed), REJECTED)
        .otherwise(RELOADED)
    )
    judged = held.drop("outcome", "fields").withColumn("text", _as_text("line")).join(latest, ["file_id", "text"], "left").withColumn("outcome", outcome)

    batch = ledger.open_batch(REPLAY, now=now, run_by="lakeload", window_start=EPOCH)
    table = f"{quarantine}/replay_{batch.batch_id}"
    judged.select("source_table", "file_id", "columns", "line", "outcome", F.when(F.col("outcome") == RELOADED, fixed).alias("fields")).write.parquet(table)
    result = spark.read.schema(LINES).parquet(table)
    reloaded = result.where(F.col("outcome") == RELOADED)
    names = reloaded.select("source_table", F.explode(normalized_names("columns")).alias("name")).distinct().groupBy("source_table")
    try:
        for source, columns in names.agg(F.array_sort(F.collect_set("name"))).collect():  # one row for each source table
            _append(reloaded.where(F.col("source_table") == source), columns, f"{quarantine}/{source}", targets[source], ledger, batch, now)
    except Exception:
        ledger.settle_batch(batch.batch_id, now, failed=True)
        rollback_batch(spark, sorted(set(targets.values())), batch.batch_id)
        raise
    ledger.settle_batch(batch.batch_id, now)
    return result


def _append(lines: DataFrame, columns: list[str], source: str, target: str, ledger: Ledger, batch: Batch, now: datetime) -> None:
    """Append lines to a target, each value under its file's own header. Empty values are null, as in files."""
    task_id, record = ledger.next_task_id(), TaskRecord(source=source, target=target, task_name=REPLAY, load_type=APPEND)
    ledger.record_task(batch, task_id, record, STARTED, now)
    values = lines.select(*[F.nullif(field_of("fields", "columns", name), F.lit("")).alias(name) for name in columns])
    rows, schema = evolve_schema(values, schema_from_json(ledger.target_schema_json(target)))
    written = write_append_partitioned(stamp_batch(rows, batch.window_end, batch.batch_id), target, source_key(source)).rows_written
    there = read_partitions(lines.sparkSession, target, schema, [(stamp_text(batch.window_end), batch.batch_id)], with_source=True)
    count = there.where(F.col(SOURCE_COLUMN) == source_key(source)).count()
    ledger.record_task(batch, task_id, record, SUCCESS, now, written, count, schema_json=schema_to_json(schema))


def landing_line_fault(csv_sources: list[str]) -> Fault:
    """Lines that do not fit their header, in CSV sources, and payments whose amount or time cannot be read."""

    def fault(source: Column, columns: Column, fields: Column) -> Column:
        amount, time = (F.trim(field_of(fields, columns, name)) for name in ("amount", "txn_ts"))
        unread = [F.coalesce(value != "", F.lit(False)) & ~valid(value) for value, valid in ((amount, is_amount), (time, is_utc_time))]
        return (source.isin(csv_sources) & (F.size(fields) != F.size(columns))) | ((source == "pmt_txn") & (unread[0] | unread[1]))

    return fault


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the faulty lines of all sources with a target, apply ``line_fixes``, and reload what is corrected.

    Returns ``source_table, file_id, outcome, fields``, a row for each line set aside.
    """
    tables = LandingTables(spark, tables_dir)
    paired = tables.containers.where("role = 'target'").select("container_key").distinct()
    specs = tables.load_specs.join(paired, "container_key", "left_semi").select("container_key", "source_table", "target_table", F.lower("format").alias("format"))
    known = specs.collect()  # one row for each configured table
    fault = landing_line_fault([s.source_table for s in known if s.format == "csv"])
    files = data_files(tables.staged_files).where("columns is not null").join(specs, ["container_key", "source_table"], "left_semi")
    lines = tables.staged_records.join(files.select("file_id", "source_table", "columns"), "file_id")

    quarantine, out = work_dir(spark, "quarantine"), work_dir(spark, "targets")
    set_aside(lines.where(fault(F.col("source_table"), F.col("columns"), F.col("fields"))), quarantine)
    newest = tables.line_fixes.agg(F.unix_micros(F.max("fixed_at"))).first()[0] or 0
    ledger = Ledger(work_dir(spark, "ledger"), spark=spark)
    now = datetime.fromtimestamp(newest // 1_000_000 + 1, EPOCH.tzinfo)
    targets = {s.source_table: table_root(out, s.target_table) for s in known}
    return replay(spark, quarantine, tables.line_fixes, fault, targets, ledger, now).select("source_table", "file_id", "outcome", "fields")


REPLAYED_LINES_SQL = r"""
WITH s AS (SELECT container_key, source_table, lower(format) = 'csv' AS csv FROM load_specs
           WHERE container_key IN (SELECT container_key FROM containers WHERE role = 'target')),
  f AS (SELECT file_id, source_table, csv, columns, list_transform(columns, lambda x: lower(trim(x))) AS names
        FROM staged_files JOIN s USING (container_key, source_table)
        WHERE columns IS NOT NULL AND length > 0 AND left(file_name, 1) NOT IN ('_', '.')),
  x AS (SELECT *, row_number() OVER (PARTITION BY file_id, bad_fields ORDER BY fixed_at DESC, fix_id DESC) AS n FROM line_fixes),
  l AS (SELECT f.*, r.fields AS line, x.fix_id, x.fixed_fields FROM staged_records r JOIN f USING (file_id)
        LEFT JOIN x ON x.n = 1 AND x.file_id = r.file_id AND x.bad_fields IS NOT DISTINCT FROM r.fields),
  v AS (SELECT *, trim(line[list_position(names, 'amount')]) AS a, trim(line[list_position(names, 'txn_ts')]) AS t,
               trim(fixed_fields[list_position(names, 'amount')]) AS fixed_a, trim(fixed_fields[list_position(names, 'txn_ts')]) AS fixed_t FROM l),
  j AS (SELECT *,
          (csv AND len(line) <> len(columns)) OR (source_table = 'pmt_txn' AND (
            (coalesce(a, '') <> '' AND NOT regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?')) OR (coalesce(t, '') <> '' AND NOT (
              regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)))) AS faulty,
          (csv AND len(fixed_fields) <> len(columns)) OR (source_table = 'pmt_txn' AND (
            (coalesce(fixed_a, '') <> '' AND NOT regexp_full_match(fixed_a, '-?[0-9]+(\.[0-9]+)?')) OR (coalesce(fixed_t, '') <> '' AND NOT (
              regexp_full_match(fixed_t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND try_strptime(fixed_t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)))) AS still_faulty
        FROM v)
SELECT source_table, file_id,
       CASE WHEN fix_id IS NULL THEN 'waiting' WHEN fixed_fields IS NULL THEN 'dropped' WHEN still_faulty THEN 'rejected' ELSE 'reloaded' END AS outcome,
       CASE WHEN fix_id IS NOT NULL AND NOT still_faulty THEN fixed_fields END AS fields
FROM j WHERE faulty
"""
