"""Current rows and change feeds, derived from loads that repeat rows and from full snapshots.

Both jobs read `staged_records` once and combine equal lines before each shuffle, so that a line or key with
very many copies costs no more than others. The `*_SQL` constants state the same results over the tables as views.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import UTC, field_of
from lakeload.operators.selection import data_files, versions_as_of
from lakeload.sources.tables import LandingTables, work_dir

ACCOUNT_COLUMNS = ("acct_no", "open_dt", "status_cd", "branch_cd", "product_cd", "credit_limit", "holder_name", "note")
DISPUTE_TEXTS = ("case_id", "acct_no", "reason_cd", "status_cd", "narrative")
SNAPSHOTS_UNTIL = datetime(2024, 4, 1, tzinfo=UTC)

_DATA = "columns IS NOT NULL AND file_name NOT LIKE '\\_%' ESCAPE '\\' AND file_name NOT LIKE '.%' AND length > 0"
_NAMES = "list_transform(columns, lambda x: lower(trim(x)))"


# --- snapshot_changes --------------------------------------------------------------------------


def changes_between_snapshots(lines: DataFrame, values: Sequence[str], snapshot: str = "snapshot") -> DataFrame:
    """The lines that each snapshot has in more or fewer copies than the one before it, by name.

    Returns ``snapshot``, ``change`` (``added`` or ``removed``), ``copies`` (how many more or fewer) and the
    values. The first snapshot is compared with an empty one. Nulls are equal to each other.
    """
    names = lines.select(F.col(snapshot).alias("_from")).distinct()
    following = names.withColumn("_next", F.lead("_from").over(Window.orderBy("_from")))  # one row per snapshot
    effects = following.select("_from", F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_next").alias("at"), F.lit(-1).alias("sign"))
    )).alias("_effect")).where("_effect.at is not null")
    counts = lines.groupBy(snapshot, *values).agg(F.count("*").alias("_n"))
    moved = counts.join(effects, F.col(snapshot) == F.col("_from"))
    changed = moved.groupBy(F.col("_effect.at").alias("snapshot"), *values).agg(F.sum(F.col("_n") * F.col("_effect.sign")).alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    return changed.select("snapshot", change, F.abs("_n").alias("copies"), *values)


def snapshot_changes(spark: SparkSession, tables_dir: str, until: datetime = SNAPSHOTS_UNTIL) -> DataFrame:
    """The weekly full snapshots of the account master as a change feed.

    Applying all changes up to a snapshot to an empty table gives exactly that snapshot's lines.
    """
    tables = LandingTables(spark, tables_dir)
    files = data_files(versions_as_of(tables.staged_files.where("source_table = 'acct_master'"), until))
    files = files.where(F.col("columns").isNotNull() & F.col("folder").rlike(r"^snap_[0-9]{8}$")).select("file_id", "folder", "columns")
    values = [F.nullif(field_of("fields", "columns", name), F.lit("")).alias(name) for name in ACCOUNT_COLUMNS]
    lines = tables.staged_records.join(files, "file_id").select(F.col("folder").alias("snapshot"), *values)
    return changes_between_snapshots(lines, ACCOUNT_COLUMNS)


ACCOUNT_CHANGES_SQL = f"""
WITH f AS (SELECT file_id, folder, {_NAMES} AS names FROM (
             SELECT * FROM staged_files WHERE source_table = 'acct_master' AND mtime < TIMESTAMPTZ '2024-04-01 00:00:00+00'
             QUALIFY row_number() OVER (PARTITION BY path ORDER BY mtime DESC, file_id DESC) = 1)
           WHERE {_DATA} AND regexp_full_match(folder, 'snap_[0-9]{{8}}')),
  l AS (SELECT folder AS snapshot, {', '.join(f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in ACCOUNT_COLUMNS)}
        FROM f JOIN staged_records USING (file_id)),
  c AS (SELECT *, count(*) AS n FROM l GROUP BY ALL),
  s AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before FROM (SELECT DISTINCT snapshot FROM l)),
  p AS (SELECT s.snapshot, c.* EXCLUDE (snapshot) FROM s JOIN c ON c.snapshot = s.before),
  d AS (SELECT coalesce(c.snapshot, p.snapshot) AS snapshot, coalesce(c.n, 0) - coalesce(p.n, 0) AS n,
               {', '.join(f"CASE WHEN c.n IS NULL THEN p.{c} ELSE c.{c} END AS {c}" for c in ACCOUNT_COLUMNS)}
        FROM c FULL JOIN p ON c.snapshot = p.snapshot AND {' AND '.join(f"c.{c} IS NOT DISTINCT FROM p.{c}" for c in ACCOUNT_COLUMNS)})
SELECT snapshot, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, abs(n)::BIGINT AS copies, {', '.join(ACCOUNT_COLUMNS)}
FROM d WHERE n <> 0
"""


# --- merge_by_key ------------------------------------------------------------------------------


def lines_by_file_and_key(lines: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per file and key: ``line``, ``n_lines``, and ``problem``.

    ``problem`` is ``no key`` for null and blank keys, ``lines differ`` if the file has different lines for the
    key, else null. ``lines`` has ``file_id`` and ``mtime`` beside the values.
    """
    line = F.struct(*values)
    grouped = lines.groupBy("mtime", "file_id", key).agg(F.min(line).alias("line"), F.max(line).alias("_last"), F.count("*").alias("n_lines"))
    blank = F.col(key).isNull() | F.col(key).rlike(r"^\s*$")
    problem = F.when(blank, "no key").when(~F.col("line").eqNullSafe(F.col("_last")), "lines differ")
    return grouped.withColumn("problem", problem).drop("_last")


def current_rows(by_file: DataFrame, key: str) -> DataFrame:
    """Each key's line in the latest file (by mtime, then file_id) that has one line for it, taken whole."""
    latest = by_file.where("problem is null").groupBy(key).agg(F.max_by("line", F.struct("mtime", "file_id")).alias("line"))
    return latest.select("line.*")


def merge_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every dispute case, whatever the order in which its files were loaded.

    What could not be merged goes to the table ``merge_problems`` in a folder under the shared checkpoint
    folder: keys with different lines in one file, and lines without a key.
    """
    tables = LandingTables(spark, tables_dir)
    files = data_files(tables.staged_files).where("source_table = 'dispute_case' and columns is not null").select("file_id", "mtime", "columns")
    texts = {name: field_of("fields", "columns", name).alias(name) for name in DISPUTE_TEXTS}
    opened = F.concat(field_of("fields", "columns", "opened_ts"), F.lit("+00:00")).try_cast("timestamp").alias("opened_ts")
    amount = field_of("fields", "columns", "amount").try_cast("double").alias("amount")
    lines = tables.staged_records.join(files, "file_id").select("file_id", "mtime", *texts.values(), opened, amount)
    columns = ["case_id", "acct_no", "opened_ts", "amount", "reason_cd", "status_cd", "narrative"]
    folder = work_dir(spark, "merge")
    lines_by_file_and_key(lines, "case_id", columns).write.parquet(f"{folder}/by_file")
    by_file = spark.read.parquet(f"{folder}/by_file")
    by_file.where("problem is not null").select("file_id", "case_id", "problem", "n_lines").write.parquet(f"{folder}/merge_problems")
    return current_rows(by_file, "case_id")


CURRENT_DISPUTES_SQL = f"""
WITH f AS (SELECT file_id, mtime, {_NAMES} AS names FROM staged_files WHERE source_table = 'dispute_case' AND {_DATA}),
  l AS (SELECT DISTINCT mtime, file_id, {', '.join(f"fields[list_position(names, '{c}')] AS {c}" for c in DISPUTE_TEXTS)},
               timezone('UTC', TRY_CAST(fields[list_position(names, 'opened_ts')] AS TIMESTAMP)) AS opened_ts,
               TRY_CAST(fields[list_position(names, 'amount')] AS DOUBLE) AS amount
        FROM f JOIN staged_records USING (file_id)),
  s AS (SELECT * FROM l WHERE NOT regexp_full_match(case_id, '\\s*')
        QUALIFY count(*) OVER (PARTITION BY file_id, case_id) = 1)
SELECT case_id, acct_no, opened_ts, amount, reason_cd, status_cd, narrative FROM s
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY mtime DESC, file_id DESC) = 1
"""
