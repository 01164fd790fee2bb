"""Reports over the staging area: what landed, when, in which shape, and what a load will make of it.

Jobs take ``(spark, tables_dir)``. ``staged_files`` records every version of every file seen in a
staging root (a path may land more than once); ``staged_records`` holds each data line's fields in
the order of its file's ``columns``.

``staged_records`` is by far the largest table. Jobs that need lines first reduce the files to the
few columns they need, join on ``file_id`` (Spark broadcasts the file side if its size in bytes allows),
and aggregate with map-side partial aggregation, so a hot account number or a much-repeated line
collapses before the shuffle.

Every ``*_SQL`` constant states the same result in plain SQL over the tables as views; the test
suite runs both and compares them. The approximate profiles have no such statement and are tested
against exact answers with tolerances instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    UTC,
    effective_load_type,
    field_of,
    file_kind,
    folder_date,
    is_data_file,
    micros,
    normalized_names,
    ts_lit,
    utc_day_start,
)
from lakeload.functions.types import evolvable_col, union_type_col
from lakeload.operators.ledger_state import current_batches
from lakeload.operators.selection import changed_folders as select_changed_folders
from lakeload.operators.selection import data_files, mtime_window_filter as select_window, versions_as_of
from lakeload.sources.tables import LandingTables, checkpoint_root, work_dir

# Window of the sample intraday selection: noon to noon, across a day boundary.
SAMPLE_WINDOW = (datetime(2024, 2, 11, 12, tzinfo=UTC), datetime(2024, 2, 12, 12, tzinfo=UTC))
# Monthly load windows of the first quarter of 2024.
MONTH_ENDS = (
    datetime(2024, 2, 1, tzinfo=UTC),
    datetime(2024, 3, 1, tzinfo=UTC),
    datetime(2024, 4, 1, tzinfo=UTC),
)
QUARTER_START = datetime(2024, 1, 1, tzinfo=UTC)
# A stopped file stream last ran at STREAM_LAST_RUN and restarts at STREAM_RESTART.
STREAM_LAST_RUN = datetime(2024, 2, 15, tzinfo=UTC)
STREAM_RESTART = datetime(2024, 4, 1, tzinfo=UTC)
SMALL_FILE_BYTES = 1_048_576
READABLE_FORMATS = ("csv", "parquet", "orc", "json", "text", "xml")

_DATA = "file_name NOT LIKE '\\_%' ESCAPE '\\' AND file_name NOT LIKE '.%' AND length > 0"


def _lines_per_file(records: DataFrame) -> DataFrame:
    return records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))


def _with_lines(files: DataFrame, records: DataFrame) -> DataFrame:
    """``files`` with ``n_lines``: the number of staged lines of each file version, 0 if none."""
    return files.join(_lines_per_file(records), "file_id", "left").withColumn(
        "n_lines", F.coalesce("n_lines", F.lit(0)).cast("bigint")
    )


def _file_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given file versions, each carrying its file's columns (records x files on file_id)."""
    return records.join(files, "file_id")


# --- file_inventory ----------------------------------------------------------------------------


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files currently in every drop folder: per path the latest version, if it is a data file."""
    columns = ["path", "source_table", "folder", "file_name", "mtime", "length"]
    return data_files(versions_as_of(LandingTables(spark, tables_dir).staged_files.select("file_id", *columns))).select(columns)


FILE_INVENTORY_SQL = f"""
SELECT path, source_table, folder, file_name, mtime, length FROM (
  SELECT * FROM staged_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY mtime DESC, file_id DESC) = 1)
WHERE {_DATA}
"""


# --- mtime_window_filter -----------------------------------------------------------------------


def mtime_window_filter(
    spark: SparkSession, tables_dir: str, start: datetime = SAMPLE_WINDOW[0], end: datetime = SAMPLE_WINDOW[1]
) -> DataFrame:
    """Data file versions whose mtime falls in ``[start, end)``."""
    files = data_files(LandingTables(spark, tables_dir).staged_files)
    return select_window(files, start, end).select("file_id", "source_table", "folder", "path", "mtime")


WINDOW_FILES_SQL = f"""
SELECT file_id, source_table, folder, path, mtime FROM staged_files
WHERE {_DATA} AND mtime >= TIMESTAMPTZ '2024-02-11 12:00:00+00' AND mtime < TIMESTAMPTZ '2024-02-12 12:00:00+00'
"""


# --- changed_folders ---------------------------------------------------------------------------


def changed_folders(
    spark: SparkSession, tables_dir: str, start: datetime = SAMPLE_WINDOW[0], end: datetime = SAMPLE_WINDOW[1]
) -> DataFrame:
    """All data file versions, up to ``end``, of every folder that received a file in the window."""
    files = data_files(LandingTables(spark, tables_dir).staged_files)
    return select_changed_folders(files, start, end).select("file_id", "source_table", "folder", "mtime")


CHANGED_FOLDER_FILES_SQL = f"""
WITH d AS (SELECT * FROM staged_files WHERE {_DATA}),
  ch AS (SELECT DISTINCT source_table, folder FROM d
         WHERE mtime >= TIMESTAMPTZ '2024-02-11 12:00:00+00' AND mtime < TIMESTAMPTZ '2024-02-12 12:00:00+00')
SELECT file_id, source_table, folder, mtime FROM d JOIN ch USING (source_table, folder)
WHERE mtime < TIMESTAMPTZ '2024-02-12 12:00:00+00'
"""


# --- files_per_window --------------------------------------------------------------------------


def files_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How daily UTC windows split the landed file versions, lines and bytes of each source table."""
    tables = LandingTables(spark, tables_dir)
    files = data_files(tables.staged_files).select("file_id", "source_table", "mtime", "length")
    return (
        _with_lines(files, tables.staged_records)
        .groupBy("source_table", utc_day_start("mtime").alias("window_start"))
        .agg(
            F.count("file_id").alias("n_files"),
            F.sum("n_lines").cast("bigint").alias("n_rows"),
            F.sum("length").cast("bigint").alias("n_bytes"),
        )
    )


FILES_PER_DAY_SQL = f"""
WITH d AS (SELECT * FROM staged_files WHERE {_DATA}),
  n AS (SELECT file_id, count(*) AS n FROM staged_records GROUP BY 1)
SELECT source_table, to_timestamp(epoch_us(mtime) // 86400000000 * 86400) AS window_start,
       count(*) AS n_files, coalesce(sum(n.n), 0)::BIGINT AS n_rows, sum(length)::BIGINT AS n_bytes
FROM d LEFT JOIN n USING (file_id) GROUP BY ALL
"""


# --- ignored_file_report -----------------------------------------------------------------------


def ignored_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files a load skips (markers, hidden, empty) or treats specially (loose files)."""
    files = LandingTables(spark, tables_dir).staged_files
    return files.select("file_id", "source_table", "path", file_kind().alias("kind")).where(F.col("kind").isNotNull())


IGNORED_FILES_SQL = """
SELECT * FROM (
  SELECT file_id, source_table, path,
         CASE WHEN file_name LIKE '\\_%' ESCAPE '\\' THEN 'marker' WHEN file_name LIKE '.%' THEN 'hidden'
              WHEN length = 0 THEN 'empty' WHEN folder = '' THEN 'loose' END AS kind
  FROM staged_files) WHERE kind IS NOT NULL
"""


# --- rewritten_file_report ---------------------------------------------------------------------


def rewritten_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that landed more than once, whether the versions hold the same lines, and the rows an
    mtime-driven load duplicates by reading every version.

    ``same_rows`` compares the versions' lines as multisets, exactly: per path and distinct line,
    every version must hold it, and equally often.
    """
    tables = LandingTables(spark, tables_dir)
    files = tables.staged_files
    multi = files.groupBy("path").agg(
        F.count("file_id").alias("versions"),
        F.min("mtime").alias("first_mtime"),
        F.max("mtime").alias("last_mtime"),
        F.min_by("file_id", F.struct("mtime", "file_id")).alias("first_file_id"),
        F.first("source_table").alias("source_table"),
    ).where(F.col("versions") > 1)
    versions = files.select("file_id", "path").join(multi.select("path", "versions", "first_file_id"), "path")
    lines = _file_lines(tables.staged_records, versions)
    per_version = lines.groupBy("path", "fields", "file_id", "versions", "first_file_id").agg(F.count(F.lit(1)).alias("c"))
    in_all = (F.count("file_id") == F.col("versions")) & (F.min("c") == F.max("c"))
    later = F.sum(F.when(F.col("file_id") != F.col("first_file_id"), F.col("c")).otherwise(0))
    per_line = per_version.groupBy("path", "fields", "versions").agg(in_all.alias("in_all"), later.alias("later"))
    compared = per_line.groupBy("path").agg(F.bool_and("in_all").alias("same_rows"), F.sum("later").alias("duplicated_rows"))
    return (
        multi.join(compared, "path", "left")
        .select(
            "path",
            "source_table",
            F.col("versions").cast("bigint").alias("versions"),
            "first_mtime",
            "last_mtime",
            F.coalesce("same_rows", F.lit(True)).alias("same_rows"),
            F.coalesce("duplicated_rows", F.lit(0)).cast("bigint").alias("duplicated_rows"),
        )
    )


REWRITTEN_PATHS_SQL = """
WITH m AS (SELECT path, count(*) AS versions, min(mtime) AS first_mtime, max(mtime) AS last_mtime,
                  arg_min(file_id, (mtime, file_id)) AS first_file_id, min(source_table) AS source_table
           FROM staged_files GROUP BY path HAVING count(*) > 1),
  l AS (SELECT f.path, r.file_id, r.fields FROM staged_records r JOIN staged_files f USING (file_id)
        WHERE f.path IN (SELECT path FROM m)),
  pv AS (SELECT path, fields, file_id, count(*) AS c FROM l GROUP BY ALL),
  pl AS (SELECT pv.path, pv.fields, count(*) AS holders, min(c) AS cmin, max(c) AS cmax FROM pv GROUP BY ALL),
  s AS (SELECT pl.path, bool_and(pl.holders = m.versions AND pl.cmin = pl.cmax) AS same_rows
        FROM pl JOIN m USING (path) GROUP BY pl.path),
  d AS (SELECT l.path, count(*) FILTER (WHERE l.file_id <> m.first_file_id) AS duplicated_rows
        FROM l JOIN m USING (path) GROUP BY l.path)
SELECT m.path, m.source_table, m.versions, m.first_mtime, m.last_mtime,
       coalesce(s.same_rows, true) AS same_rows, coalesce(d.duplicated_rows, 0)::BIGINT AS duplicated_rows
FROM m LEFT JOIN s USING (path) LEFT JOIN d USING (path)
"""


# --- late_file_report and approx_lag_quantiles -------------------------------------------------


def _lags(files: DataFrame) -> DataFrame:
    """Data files with a dated folder and ``lag_us``: mtime minus the folder's date, in microseconds."""
    return (
        data_files(files)
        .withColumn("folder_day", folder_date("folder"))
        .where(F.col("folder_day").isNotNull())
        .withColumn("lag_us", micros("mtime") - micros("folder_day"))
    )


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far file mtimes stray from their drop folder's date, per source table."""
    lags = _lags(LandingTables(spark, tables_dir).staged_files)
    lag = F.col("lag_us")
    return lags.groupBy("source_table").agg(
        F.count("file_id").alias("n_files"),
        F.count_if((lag >= 0) & (lag < MICROS_PER_DAY)).cast("bigint").alias("on_time"),
        F.count_if(lag >= MICROS_PER_DAY).cast("bigint").alias("late"),
        F.count_if(lag < 0).cast("bigint").alias("backdated"),
        F.floor(F.max(F.when(lag >= MICROS_PER_DAY, lag)) / MICROS_PER_HOUR).cast("bigint").alias("max_late_hours"),
        F.floor(F.max(F.when(lag < 0, -lag)) / MICROS_PER_DAY).cast("bigint").alias("max_backdated_days"),
    )


_LAGS_SQL = f"""
WITH d AS (SELECT *, CASE
      WHEN regexp_full_match(folder, '\\d{{8}}') THEN try_strptime(folder, '%Y%m%d')
      WHEN regexp_full_match(folder, 'snap_\\d{{8}}') THEN try_strptime(substr(folder, 6), '%Y%m%d')
      WHEN regexp_full_match(folder, 'load_dt=\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(substr(folder, 9), '%Y-%m-%d')
    END AS fday FROM staged_files WHERE {_DATA}),
  g AS (SELECT *, epoch_us(mtime) - epoch_us(fday) AS lag FROM d WHERE fday IS NOT NULL)
"""

LATE_FILES_SQL = _LAGS_SQL + """
SELECT source_table, count(*) AS n_files,
       count(*) FILTER (WHERE lag >= 0 AND lag < 86400000000) AS on_time,
       count(*) FILTER (WHERE lag >= 86400000000) AS late,
       count(*) FILTER (WHERE lag < 0) AS backdated,
       floor(max(lag) FILTER (WHERE lag >= 86400000000) / 3600000000)::BIGINT AS max_late_hours,
       floor(max(-lag) FILTER (WHERE lag < 0) / 86400000000)::BIGINT AS max_backdated_days
FROM g GROUP BY source_table
"""


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of file lateness per source table, to size a stream's file age and window overlap.

    ``percentile_approx`` keeps a bounded sketch per table; ``accuracy`` 10,000 bounds the rank
    error at 0.01% of the table's files.
    """
    lags = _lags(LandingTables(spark, tables_dir).staged_files).withColumn(
        "lag_hours", F.col("lag_us").cast("double") / MICROS_PER_HOUR
    )
    return lags.groupBy("source_table").agg(
        F.count("file_id").alias("n_files"),
        F.min("lag_hours").alias("min_lag"),
        F.percentile_approx("lag_hours", [0.5, 0.95, 0.99], accuracy).alias("q"),
    ).select(
        "source_table", "n_files", "min_lag",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


# --- small_file_report -------------------------------------------------------------------------


def small_file_report(spark: SparkSession, tables_dir: str, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Drop folders made of many small files, which cost listing and scheduling time at scale."""
    files = data_files(LandingTables(spark, tables_dir).staged_files)
    return files.groupBy("source_table", "folder").agg(
        F.count("file_id").alias("n_files"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("length") < small_bytes).cast("bigint").alias("n_small"),
        (F.sum("length") / F.count("file_id")).cast("double").alias("avg_bytes"),
    )


SMALL_FILES_SQL = f"""
SELECT source_table, folder, count(*) AS n_files, sum(length)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE length < 1048576) AS n_small, sum(length) / count(*) AS avg_bytes
FROM staged_files WHERE {_DATA} GROUP BY ALL
"""


# --- container_pairing and spec_validation -----------------------------------------------------


def pair_containers(containers: DataFrame) -> DataFrame:
    """``container_key, staging_root, target_root``: loads write a staging root's tables under the
    target root with the same key."""
    staging = containers.where(F.col("role") == "staging").select("container_key", F.col("root_path").alias("staging_root"))
    target = containers.where(F.col("role") == "target").select("container_key", F.col("root_path").alias("target_root"))
    return staging.join(target, "container_key", "left")


def container_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and target roots paired by container key; the target root is null when none exists."""
    return pair_containers(LandingTables(spark, tables_dir).containers)


CONTAINER_PAIRS_SQL = """
SELECT s.container_key, s.root_path AS staging_root, t.root_path AS target_root
FROM containers s LEFT JOIN containers t ON t.container_key = s.container_key AND t.role = 'target'
WHERE s.role = 'staging'
"""


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-run checks of every configured table: files staged, target root paired, format readable,
    and the load type a run will actually apply."""
    tables = LandingTables(spark, tables_dir)
    staged = tables.staged_files.select("container_key", "source_table").distinct().withColumn("has_staging_files", F.lit(True))
    targets = (
        tables.containers.where(F.col("role") == "target").select("container_key").distinct()
        .withColumn("has_target_root", F.lit(True))
    )
    return (
        tables.load_specs.join(staged, ["container_key", "source_table"], "left")
        .join(targets, "container_key", "left")
        .select(
            "spec_id",
            "source_table",
            effective_load_type("load_type").alias("effective_load_type"),
            F.coalesce(F.lower("format").isin(*READABLE_FORMATS), F.lit(False)).alias("format_ok"),
            F.coalesce("has_staging_files", F.lit(False)).alias("has_staging_files"),
            F.coalesce("has_target_root", F.lit(False)).alias("has_target_root"),
        )
    )


SPEC_CHECKS_SQL = """
SELECT spec_id, source_table,
       CASE WHEN load_type = 'FULL_REFRESH' THEN 'FULL_REFRESH' ELSE 'APPEND' END AS effective_load_type,
       coalesce(lower(format) IN ('csv', 'parquet', 'orc', 'json', 'text', 'xml'), false) AS format_ok,
       EXISTS (SELECT 1 FROM staged_files f WHERE f.container_key = s.container_key AND f.source_table = s.source_table)
         AS has_staging_files,
       EXISTS (SELECT 1 FROM containers c WHERE c.container_key = s.container_key AND c.role = 'target') AS has_target_root
FROM load_specs s
"""


# --- header_conflict_check, folder_schemas, schema_drift_report, type_conflict_check ----------


def header_conflict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the drop folders whose files disagree on column names or order (exactly: case and spaces count).

    Reading such a folder as one unit would silently swap values. The files of these folders go to a quarantine table
    (``file_id, path, columns``, by source table and folder), so that a load can leave them out until they are mended.
    """
    files = data_files(LandingTables(spark, tables_dir).staged_files).where(F.col("columns").isNotNull())
    return quarantine_conflicts(files, work_dir(spark, "header-conflicts"))


def quarantine_conflicts(files: DataFrame, quarantine: str) -> DataFrame:
    """Write the files of folders with several headers to ``quarantine``; returns those folders and their counts."""
    folder = ["source_table", "folder"]
    counts = F.size(F.collect_set("columns"))
    mixed = files.groupBy(*folder).agg(counts.alias("n")).where("n > 1").select(F.struct(*folder).alias("mixed"))
    held = files.join(mixed, F.struct(*folder).eqNullSafe(F.col("mixed")), "left_semi").select(*folder, "file_id", "path", "columns")
    held.write.mode("overwrite").parquet(quarantine)
    held = files.sparkSession.read.schema(held.schema).parquet(quarantine)
    return held.groupBy(*folder).agg(F.count("file_id").alias("n_files"), counts.cast("bigint").alias("n_headers"))


HEADER_CONFLICTS_SQL = f"""
SELECT source_table, folder, count(*) AS n_files, count(DISTINCT columns) AS n_headers
FROM staged_files WHERE {_DATA} AND columns IS NOT NULL GROUP BY ALL HAVING count(DISTINCT columns) > 1
"""


def folder_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drop folder's distinct schemas: the unit a load infers and reads together."""
    files = data_files(LandingTables(spark, tables_dir).staged_files).where(F.col("columns").isNotNull())
    return files.groupBy("source_table", "folder", "columns", "column_types").agg(
        F.count("file_id").alias("n_files"), F.min("mtime").alias("first_mtime"), F.max("mtime").alias("last_mtime")
    )


FOLDER_SCHEMAS_SQL = f"""
SELECT source_table, folder, columns, column_types, count(*) AS n_files, min(mtime) AS first_mtime, max(mtime) AS last_mtime
FROM staged_files WHERE {_DATA} AND columns IS NOT NULL GROUP BY ALL
"""


def _declared_columns(files: DataFrame) -> DataFrame:
    """One row per (data file, column): normalized name and declared type at the same position."""
    return (
        data_files(files)
        .where(F.col("columns").isNotNull())
        .select(
            "file_id",
            "source_table",
            "mtime",
            F.posexplode(normalized_names("columns")).alias("pos", "column_name"),
            "column_types",
        )
        .withColumn("type", F.try_element_at("column_types", (F.col("pos") + 1).cast("int")))
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each column of a source table appears and disappears, and the types it was declared with."""
    cols = _declared_columns(LandingTables(spark, tables_dir).staged_files)
    return cols.groupBy("source_table", "column_name").agg(
        F.countDistinct("file_id").alias("n_files"),
        F.min("mtime").alias("first_seen"),
        F.max("mtime").alias("last_seen"),
        F.array_sort(F.collect_set("type")).alias("types"),
    )


_DECLARED_COLUMNS_SQL = f"""
WITH c AS (SELECT file_id, source_table, mtime, lower(trim(columns[i])) AS column_name, column_types[i] AS type
           FROM (SELECT *, unnest(generate_series(1, len(columns))) AS i FROM staged_files
                 WHERE {_DATA} AND columns IS NOT NULL))
"""

SCHEMA_DRIFT_SQL = _DECLARED_COLUMNS_SQL + """
SELECT source_table, column_name, count(DISTINCT file_id) AS n_files, min(mtime) AS first_seen, max(mtime) AS last_seen,
       list_sort(list_distinct(list(type))) AS types
FROM c GROUP BY ALL
"""


def type_conflict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns declared with more than one type, the type a load reads them as, and whether stored
    data can be widened or the load must fail."""
    cols = _declared_columns(LandingTables(spark, tables_dir).staged_files)
    return (
        cols.groupBy("source_table", "column_name")
        .agg(F.array_sort(F.collect_set("type")).alias("types"))
        .where(F.size("types") > 1)
        .select("source_table", "column_name", "types", union_type_col(F.col("types")).alias("union_type"),
                evolvable_col(F.col("types")).alias("evolvable"))
    )


TYPE_CONFLICTS_SQL = _DECLARED_COLUMNS_SQL + """,
  t AS (SELECT source_table, column_name, list_sort(list_distinct(list(type))) AS types FROM c GROUP BY ALL)
SELECT source_table, column_name, types,
       CASE WHEN len(types) = 1 THEN types[1]
            WHEN list_bool_and(list_transform(types, lambda x: x IN ('int', 'bigint'))) THEN 'bigint'
            WHEN list_bool_and(list_transform(types, lambda x: x IN ('float', 'double'))) THEN 'double'
            WHEN list_contains(types, 'string') THEN 'string' END AS union_type,
       list_bool_and(list_transform(types, lambda x: x IN ('int', 'bigint')))
         OR list_bool_and(list_transform(types, lambda x: x IN ('float', 'double'))) AS evolvable
FROM t WHERE len(types) > 1
"""


# --- source_row_count --------------------------------------------------------------------------


def _monthly_window_end(mtime: Column) -> Column:
    """The end of the first-quarter monthly window holding ``mtime``; null outside the quarter."""
    out = None
    start = QUARTER_START
    for end in MONTH_ENDS:
        cond = (mtime >= ts_lit(start)) & (mtime < ts_lit(end))
        out = F.when(cond, ts_lit(end)) if out is None else out.when(cond, ts_lit(end))
        start = end
    return out


def source_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows each source table delivers in each monthly load window; 0 where none."""
    tables = LandingTables(spark, tables_dir)
    files = data_files(tables.staged_files).withColumn("window_end", _monthly_window_end(F.col("mtime")))
    counts = (
        _with_lines(files.where(F.col("window_end").isNotNull()).select("file_id", "source_table", "window_end"),
                    tables.staged_records)
        .groupBy("source_table", "window_end")
        .agg(F.count("file_id").alias("n_files"), F.sum("n_lines").cast("bigint").alias("n_rows"))
    )
    grid = tables.staged_files.select("source_table").distinct().select(
        "source_table", F.explode(F.array(*[ts_lit(e) for e in MONTH_ENDS])).alias("window_end")
    )
    return grid.join(counts, ["source_table", "window_end"], "left").select(
        "source_table",
        "window_end",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


MONTHLY_SOURCE_ROWS_SQL = f"""
WITH w AS (SELECT * FROM (VALUES (TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00'),
                                 (TIMESTAMPTZ '2024-02-01 00:00:00+00', TIMESTAMPTZ '2024-03-01 00:00:00+00'),
                                 (TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00')) v(ws, we)),
  n AS (SELECT file_id, count(*) AS n FROM staged_records GROUP BY 1),
  d AS (SELECT f.source_table, w.we, f.file_id, coalesce(n.n, 0) AS n
        FROM staged_files f JOIN w ON f.mtime >= w.ws AND f.mtime < w.we LEFT JOIN n USING (file_id)
        WHERE {_DATA}),
  g AS (SELECT DISTINCT source_table, we FROM staged_files, w)
SELECT g.source_table, g.we AS window_end, count(d.file_id) AS n_files, coalesce(sum(d.n), 0)::BIGINT AS n_rows
FROM g LEFT JOIN d USING (source_table, we) GROUP BY ALL
"""


# --- file_batch_assignment ---------------------------------------------------------------------


def file_batch_assignment(spark: SparkSession, tables_dir: str, bucket_days: int = 31) -> DataFrame:
    """Trace each landed data file to the successful batches whose window covered its mtime.

    This is an interval join: point ``mtime`` against windows ``[window_start, window_end)`` of the
    batches of the file's batch name. Windows are exploded into fixed time buckets of
    ``bucket_days`` that they overlap, so the join is an equi-join on ``(batch_name, bucket)`` plus
    a range filter, and each file is compared only with windows near its mtime. The window side is
    ledger-sized, and Spark broadcasts it if its size in bytes allows.
    """
    tables = LandingTables(spark, tables_dir)
    bucket_us = bucket_days * MICROS_PER_DAY
    specs = tables.load_specs.select("container_key", "source_table", "batch_name")
    files = (
        data_files(tables.staged_files).join(specs, ["container_key", "source_table"])
        .select("file_id", "batch_name", "mtime", F.floor(micros("mtime") / bucket_us).alias("bucket"))
    )
    windows = (
        current_batches(tables.batch_log)
        .where(F.col("status") == "SUCCESS")
        .select(
            "batch_id", "batch_name", "window_start", "window_end",
            F.explode(
                F.sequence(
                    F.floor(micros("window_start") / bucket_us),
                    F.floor((micros("window_end") - 1) / bucket_us),
                )
            ).alias("bucket"),
        )
    )
    covering = files.join(windows, ["batch_name", "bucket"], "left").where(
        F.col("batch_id").isNull() | ((F.col("mtime") >= F.col("window_start")) & (F.col("mtime") < F.col("window_end")))
    )
    # Files whose bucket matched only non-covering windows drop out of ``covering``; add them back.
    return (
        files.select("file_id", "batch_name")
        .join(
            covering.groupBy("file_id").agg(F.count("batch_id").alias("n_covering"), F.min("batch_id").alias("first_batch_id")),
            "file_id",
            "left",
        )
        .select("file_id", "batch_name", F.coalesce("n_covering", F.lit(0)).cast("bigint").alias("n_covering"), "first_batch_id")
    )


FILE_COVERING_BATCHES_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM batch_log),
  cb AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY seq DESC) = 1),
  f AS (SELECT f.file_id, s.batch_name, f.mtime FROM staged_files f
        JOIN load_specs s ON s.container_key = f.container_key AND s.source_table = f.source_table WHERE {_DATA})
SELECT f.file_id, f.batch_name, count(cb.batch_id) AS n_covering, min(cb.batch_id) AS first_batch_id
FROM f LEFT JOIN cb ON cb.batch_name = f.batch_name AND cb.status = 'SUCCESS'
                    AND cb.window_start <= f.mtime AND f.mtime < cb.window_end
GROUP BY ALL
"""


# --- stream_restart_backlog --------------------------------------------------------------------


def stream_restart_backlog(
    spark: SparkSession, tables_dir: str, last_run: datetime = STREAM_LAST_RUN, restart: datetime = STREAM_RESTART
) -> DataFrame:
    """What a stopped file stream picks up on restart: new paths and their lines, back-dated ones a
    window would miss, and rewrites of loaded paths that it skips (it loads each path once).

    A version lands at its mtime or, if that is later, on the date of its drop folder."""
    tables = LandingTables(spark, tables_dir)
    files = tables.staged_files.withColumn("landed", F.greatest("mtime", folder_date("folder")))
    is_data = is_data_file() & F.col("columns").isNotNull()

    def held_at(time: datetime) -> DataFrame:
        return versions_as_of(files.where(F.col("landed") < ts_lit(time)))

    before1 = held_at(last_run).select("path", F.col("mtime").alias("mtime1"), is_data.alias("loaded"))
    before2 = held_at(restart).select("path", "source_table", "file_id", "mtime", is_data.alias("is_data"))
    both = before2.join(before1, "path", "left").withColumn("loaded", F.coalesce("loaded", F.lit(False)))
    new = both.where(~F.col("loaded") & F.col("is_data"))
    new_stats = _with_lines(new.select("file_id", "source_table", "mtime"), tables.staged_records).groupBy("source_table").agg(
        F.count("file_id").alias("n_new_paths"),
        F.sum("n_lines").alias("n_rows"),
        F.count_if(F.col("mtime") < ts_lit(last_run)).alias("n_backdated"),
    )
    skipped = both.where(F.col("loaded") & (F.col("mtime") > F.col("mtime1"))).groupBy("source_table").agg(
        F.count("path").alias("n_rewrites_skipped")
    )
    return (
        files.select("source_table").distinct()
        .join(new_stats, "source_table", "left")
        .join(skipped, "source_table", "left")
        .select(
            "source_table",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_new_paths", "n_rows", "n_backdated", "n_rewrites_skipped")],
        )
    )


STREAM_BACKLOG_SQL = f"""
WITH f AS (SELECT *, greatest(mtime, timezone('UTC', try_strptime(nullif(regexp_replace(regexp_extract(folder,
                  '^(\\d{{8}}|snap_\\d{{8}}|load_dt=\\d{{4}}-\\d{{2}}-\\d{{2}})$'), '[^0-9]', '', 'g'), ''), '%Y%m%d'))) AS landed
           FROM staged_files),
  v1 AS (SELECT path, mtime AS mtime1, ({_DATA} AND columns IS NOT NULL) AS loaded FROM f
            WHERE landed < TIMESTAMPTZ '2024-02-15 00:00:00+00'
            QUALIFY row_number() OVER (PARTITION BY path ORDER BY mtime DESC, file_id DESC) = 1),
  v2 AS (SELECT path, source_table, file_id, mtime, ({_DATA} AND columns IS NOT NULL) AS is_data FROM f
         WHERE landed < TIMESTAMPTZ '2024-04-01 00:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY path ORDER BY mtime DESC, file_id DESC) = 1),
  j AS (SELECT v2.*, coalesce(v1.loaded, false) AS loaded, v1.mtime1 FROM v2 LEFT JOIN v1 USING (path)),
  n AS (SELECT file_id, count(*) AS n FROM staged_records GROUP BY 1),
  nw AS (SELECT source_table, count(*) AS n_new_paths, coalesce(sum(n.n), 0) AS n_rows,
                count(*) FILTER (WHERE mtime < TIMESTAMPTZ '2024-02-15 00:00:00+00') AS n_backdated
         FROM j LEFT JOIN n USING (file_id) WHERE NOT loaded AND is_data GROUP BY 1),
  sk AS (SELECT source_table, count(*) AS n_rewrites_skipped FROM j WHERE loaded AND mtime > mtime1 GROUP BY 1)
SELECT t.source_table, coalesce(nw.n_new_paths, 0)::BIGINT AS n_new_paths, coalesce(nw.n_rows, 0)::BIGINT AS n_rows,
       coalesce(nw.n_backdated, 0)::BIGINT AS n_backdated, coalesce(sk.n_rewrites_skipped, 0)::BIGINT AS n_rewrites_skipped
FROM (SELECT DISTINCT source_table FROM staged_files) t LEFT JOIN nw USING (source_table) LEFT JOIN sk USING (source_table)
"""


# --- line-level profiles -----------------------------------------------------------------------


def _data_lines(tables: LandingTables, extra: list[str] | None = None) -> DataFrame:
    """Lines of all data file versions, with their file's ``source_table`` and ``columns``."""
    cols = ["file_id", "source_table", "columns"] + (extra or [])
    files = data_files(tables.staged_files).select(*cols)
    return _file_lines(tables.staged_records, files)


def approx_distinct_keys_per_load(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct account numbers each monthly load touches, per source table.

    HyperLogLog++ (``approx_count_distinct``) merges per-partition sketches, so a hot account does
    not concentrate work; ``rsd`` 0.01 keeps the estimate well inside a 5% error.
    """
    tables = LandingTables(spark, tables_dir)
    lines = (
        _data_lines(tables, ["mtime"])
        .withColumn("window_end", _monthly_window_end(F.col("mtime")))
        .withColumn("acct_no", field_of("fields", "columns", "acct_no"))
        .where(F.col("window_end").isNotNull() & F.col("acct_no").isNotNull())
    )
    return lines.groupBy("source_table", "window_end").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("acct_no", rsd).cast("bigint").alias("approx_accounts")
    )


def key_skew_report(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The account numbers that dominate the staged lines, with their share of all keyed lines.

    Counting is a partial aggregate, so even an account holding a third of all lines is combined
    map-side; the top ``top`` come from a bounded top-k, not a global sort.
    """
    tables = LandingTables(spark, tables_dir)
    keys = _data_lines(tables).select(field_of("fields", "columns", "acct_no").alias("acct_no")).where(
        F.col("acct_no").isNotNull()
    )
    # The per-account counts are written once to the shared checkpoint folder, so the grand total and
    # the top-k both read that small result instead of scanning the lines twice.
    checkpoint_root(spark)
    counts = keys.groupBy("acct_no").agg(F.count(F.lit(1)).alias("n_lines")).checkpoint()
    total = counts.agg(F.sum("n_lines")).first()[0] or 0
    leaders = counts.orderBy(F.desc("n_lines"), F.asc("acct_no")).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(F.desc("n_lines"), F.asc("acct_no"))).cast("int").alias("rank"),
        "acct_no",
        "n_lines",
        (F.col("n_lines") / F.lit(float(total) if total else None)).alias("share"),
    )


_LINES_SQL = f"""
WITH l AS (SELECT f.file_id, f.source_table, f.columns, f.mtime, r.fields,
                  list_transform(f.columns, lambda x: lower(trim(x))) AS ncols
           FROM staged_records r JOIN staged_files f USING (file_id) WHERE {_DATA})
"""

ACCOUNT_SKEW_SQL = _LINES_SQL + """,
  k AS (SELECT fields[list_position(ncols, 'acct_no')] AS acct_no FROM l WHERE list_position(ncols, 'acct_no') > 0),
  c AS (SELECT acct_no, count(*) AS n_lines FROM k WHERE acct_no IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n_lines DESC, acct_no ASC))::INTEGER AS rank, acct_no, n_lines,
       n_lines / (SELECT sum(n_lines) FROM c) AS share
FROM c ORDER BY n_lines DESC, acct_no ASC LIMIT 10
"""


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines per source table, within and across files (loads keep them as they are)."""
    tables = LandingTables(spark, tables_dir)
    per_line = _data_lines(tables).groupBy("source_table", "fields").agg(F.count(F.lit(1)).alias("c"))
    counts = per_line.groupBy("source_table").agg(
        F.sum("c").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("n_extra"),
        F.max("c").cast("bigint").alias("max_copies"),
    )
    sources = data_files(tables.staged_files).select("source_table").distinct()
    return sources.join(counts, "source_table", "left").fillna(0)


DUPLICATE_LINES_SQL = _LINES_SQL + """,
  c AS (SELECT source_table, fields, count(*) AS c FROM l GROUP BY ALL)
SELECT source_table, coalesce(sum(c), 0)::BIGINT AS n_lines, count(c) AS n_distinct,
       (coalesce(sum(c), 0) - count(c))::BIGINT AS n_extra, coalesce(max(c), 0)::BIGINT AS max_copies
FROM (SELECT DISTINCT f.source_table FROM staged_files f WHERE """ + _DATA + """) LEFT JOIN c USING (source_table)
GROUP BY source_table
"""


def key_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured source with a key column: lines whose key is missing, null or blank."""
    tables = LandingTables(spark, tables_dir)
    specs = tables.load_specs.where(F.col("key_column").isNotNull()).select("container_key", "source_table", "key_column")
    files = data_files(tables.staged_files).select("file_id", "container_key", "source_table", "columns").join(
        specs, ["container_key", "source_table"]
    )
    lines = _file_lines(tables.staged_records, files)
    pos = F.array_position(normalized_names("columns"), F.col("key_column"))
    value = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
    counts = lines.groupBy("container_key", "source_table").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(value.isNull() | value.rlike(r"^\s*$")).cast("bigint").alias("n_null_key"),
    )
    with_files = files.select("container_key", "source_table", "key_column").distinct()
    return (
        with_files.join(counts, ["container_key", "source_table"], "left")
        .select(
            "source_table",
            "key_column",
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_null_key", F.lit(0)).cast("bigint").alias("n_null_key"),
        )
    )


KEY_NULLS_SQL = f"""
WITH s AS (SELECT container_key, source_table, key_column FROM load_specs WHERE key_column IS NOT NULL),
  f AS (SELECT f.file_id, f.container_key, f.source_table, s.key_column,
               list_position(list_transform(f.columns, lambda x: lower(trim(x))), s.key_column) AS pos
        FROM staged_files f JOIN s USING (container_key, source_table) WHERE {_DATA}),
  l AS (SELECT f.container_key, f.source_table, f.key_column,
               CASE WHEN f.pos > 0 THEN r.fields[f.pos] END AS v
        FROM f JOIN staged_records r USING (file_id))
SELECT fs.source_table, fs.key_column, count(l.key_column) AS n_lines,
       count(*) FILTER (WHERE l.key_column IS NOT NULL AND (l.v IS NULL OR regexp_full_match(l.v, '\\s*'))) AS n_null_key
FROM (SELECT DISTINCT container_key, source_table, key_column FROM f) fs
LEFT JOIN l USING (container_key, source_table)
GROUP BY ALL
"""


def with_line_problem(lines: DataFrame) -> DataFrame:
    """CSV lines with ``problem``: ``short`` or ``long`` if they do not fit their header, else ``none``."""
    n_fields, n_cols = F.size("fields"), F.size("columns")
    problem = F.when(n_fields < n_cols, "short").when(n_fields > n_cols, "long").otherwise("none")
    return lines.withColumn("problem", problem)


def ragged_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate CSV lines against their header.

    The lines go to a table in the shared checkpoint folder, partitioned by ``problem``: loads take the
    partition ``none``, and ``short`` and ``long`` are the quarantine.
    """
    tables = LandingTables(spark, tables_dir)
    csv_sources = tables.load_specs.where(F.lower("format") == "csv").select("source_table").distinct()
    files = data_files(tables.staged_files).join(csv_sources, "source_table", "left_semi").select("file_id", "source_table", "columns")
    checked = f"{work_dir(spark, 'quarantine')}/checked_lines"
    lines = with_line_problem(_file_lines(tables.staged_records, files))
    lines.select("file_id", "source_table", "fields", "problem").write.partitionBy("problem").parquet(checked)
    schema = "file_id bigint, source_table string, fields array<string>, problem string"
    counts = spark.read.schema(schema).parquet(checked).groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *(F.count_if(F.col("problem") == p).cast("bigint").alias(f"n_{n}") for p, n in (("short", "short"), ("long", "long"), ("none", "valid"))),
    )
    return files.select("source_table").distinct().join(counts, "source_table", "left").fillna(0)


RAGGED_LINES_SQL = f"""
SELECT f.source_table, count(r.file_id) AS n_lines,
       count(*) FILTER (WHERE len(r.fields) < len(f.columns)) AS n_short,
       count(*) FILTER (WHERE len(r.fields) > len(f.columns)) AS n_long,
       count(r.file_id) - n_short - n_long AS n_valid
FROM staged_files f LEFT JOIN staged_records r USING (file_id)
WHERE {_DATA} AND f.source_table IN (SELECT source_table FROM load_specs WHERE lower(format) = 'csv')
GROUP BY 1
"""

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_PARTS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def is_amount(text: Column) -> Column:
    """Whether a trimmed text is a plain decimal number; false for null."""
    return F.coalesce(text.rlike(AMOUNT_PATTERN), F.lit(False))


def is_utc_time(text: Column) -> Column:
    """Whether a trimmed text is a real UTC time in the exact layout ``yyyy-MM-dd HH:mm:ss``; false for null.

    The time is built in UTC, so the session time zone's daylight-saving gaps play no part.
    """
    parts = [F.regexp_extract(text, TIMESTAMP_PARTS, i).try_cast("int") for i in range(1, 7)]
    real = F.try_make_timestamp(*parts, F.lit("UTC")).isNotNull()
    return F.coalesce(text.rlike(TIMESTAMP_PATTERN) & (parts[3] < 24) & (parts[5] < 60) & real, F.lit(False))


def typed_cast_check(spark: SparkSession, tables_dir: str, source_table: str = "pmt_txn") -> DataFrame:
    """Check that CSV payment amounts and timestamps parse before a typed target is built.

    Lines with an invalid value are written to a quarantine table in the shared checkpoint folder.
    """
    tables = LandingTables(spark, tables_dir)
    files = data_files(tables.staged_files).where(F.col("source_table") == source_table).select(
        "file_id", "source_table", "columns"
    )
    lines = _file_lines(tables.staged_records, files)
    amount = F.trim(field_of("fields", "columns", "amount"))
    ts = F.trim(field_of("fields", "columns", "txn_ts"))
    checked = lines.select(
        "file_id",
        "fields",
        (amount.isNull() | (amount == "")).alias("amount_blank"),
        is_amount(amount).alias("amount_ok"),
        (ts.isNull() | (ts == "")).alias("ts_blank"),
        is_utc_time(ts).alias("ts_ok"),
    )
    seen = Observation()
    counted = checked.observe(
        seen,
        F.count(F.lit(1)).alias("lines"),
        F.count_if("amount_blank").alias("amount_blank"),
        F.count_if(~F.col("amount_blank") & ~F.col("amount_ok")).alias("amount_invalid"),
        F.count_if("ts_blank").alias("ts_blank"),
        F.count_if(~F.col("ts_blank") & ~F.col("ts_ok")).alias("ts_invalid"),
    )
    bad = counted.where((~F.col("amount_blank") & ~F.col("amount_ok")) | (~F.col("ts_blank") & ~F.col("ts_ok")))
    bad.select("file_id", "fields").write.parquet(work_dir(spark, "quarantine") + "/invalid_casts")
    n = {name: seen.get.get(name) or 0 for name in ("lines", "amount_blank", "amount_invalid", "ts_blank", "ts_invalid")}
    return spark.createDataFrame(
        [("amount", n["lines"], n["amount_blank"], n["amount_invalid"]), ("txn_ts", n["lines"], n["ts_blank"], n["ts_invalid"])],
        "column_name string, n_lines bigint, n_blank bigint, n_invalid bigint",
    )


CAST_CHECKS_SQL = _LINES_SQL + """,
  p AS (SELECT trim(CASE WHEN list_position(ncols, 'amount') > 0 THEN fields[list_position(ncols, 'amount')] END) AS a,
               trim(CASE WHEN list_position(ncols, 'txn_ts') > 0 THEN fields[list_position(ncols, 'txn_ts')] END) AS t
        FROM l WHERE source_table = 'pmt_txn')
SELECT 'amount' AS column_name, count(*) AS n_lines,
       count(*) FILTER (WHERE a IS NULL OR a = '') AS n_blank,
       count(*) FILTER (WHERE NOT (a IS NULL OR a = '') AND NOT regexp_full_match(a, '-?[0-9]+(\\.[0-9]+)?')) AS n_invalid
FROM p
UNION ALL
SELECT 'txn_ts', count(*), count(*) FILTER (WHERE t IS NULL OR t = ''),
       count(*) FILTER (WHERE NOT (t IS NULL OR t = '') AND NOT (
         regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
FROM p
"""
