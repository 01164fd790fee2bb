"""Writing and reading target tables.

Layout: ``<target>/delta_end_dt=<stamp>/curr_batch_id=<id>/load_source=<source>/part-*.parquet``. Both
load modes write one new partition per load and source and touch nothing else; the writer uses dynamic
partition overwrite, so retrying a source's load replaces only the rows it wrote itself, also where
several sources share the target. What a reader sees is decided by the ledger
(``read_target``): a full refresh hides earlier loads without deleting them, so they remain
recoverable until vacuum removes them after the retention period.

Writes are narrow: each scan task writes its rows straight into the load's partition, with no
shuffle. The row count comes from an ``Observation`` filled by the write itself, so the source is
scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import FULL_REFRESH
from lakeload.operators.stamp import BATCH_COLUMN, PARTITION_COLUMNS, SOURCE_COLUMN, STAMP_COLUMN
from lakeload.sources.discovery import glob_escape, listed_together, path_exists, qualified


@dataclass(frozen=True)
class LoadResult:
    target: str
    load_type: str
    stamp: str
    batch_id: int
    rows_written: int


def source_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Count the rows of a load without a second pass over the source.

    Returns the DataFrame to write and an ``Observation`` whose ``rows`` metric the write fills in
    (0 for an empty write); read ``obs.get["rows"]`` after the action.
    """
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


#: The loads that this process has written, as folders. Clean-up deletes no others.
_written_here: set[str] = set()
#: The targets that ``write_loads`` has begun in this process.
_begun: set[str] = set()
_beginning = Lock()


def load_folder(target: str, stamp: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/{STAMP_COLUMN}={stamp}/{BATCH_COLUMN}={int(batch_id)}"


def written_here(folder: str) -> bool:
    """Whether this process wrote the load in a (fully qualified) folder."""
    return folder in _written_here


def _begin(spark: SparkSession, target: str) -> bool:
    """Whether a target is new, so that a write has no earlier rows to replace. Only one writer is told so."""
    with _beginning:
        folder = qualified(spark, target)
        new = folder not in _begun and not _has_entries(spark, folder)
        _begun.add(folder)
    return new


def _has_entries(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path_exists(spark, folder) and len(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)) > 0


def _write(df: DataFrame, target: str, source: str | None = None) -> tuple[int, str, int]:
    """Write a stamped load; returns ``(rows, stamp, batch_id)`` observed during the write.

    ``source`` (a ``source_key``) gives the rows a partition of their own within the load.
    """
    missing = [c for c in PARTITION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"stamp the load first; missing {missing}")
    obs = Observation()
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.max(STAMP_COLUMN).alias("stamp"),
        F.max(BATCH_COLUMN).alias("batch"),
    )
    levels = [*PARTITION_COLUMNS]
    if source is not None:
        observed = observed.withColumn(SOURCE_COLUMN, F.lit(source))
        levels.append(SOURCE_COLUMN)
    observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*levels).parquet(target)
    got = obs.get
    rows, stamp, batch = int(got.get("rows") or 0), got.get("stamp") or "", int(got.get("batch") or 0)
    if rows:
        _written_here.add(qualified(df.sparkSession, load_folder(target, stamp, batch)))
    return rows, stamp, batch


def write_loads(df: DataFrame, target: str, source: str, loads: Sequence[tuple[str, int]]) -> dict[tuple[str, int], int]:
    """Write the rows of many loads in one job, each to its own partition.

    ``df`` has each row's ``delta_end_dt`` and ``curr_batch_id``, which ``loads`` lists. Returns the rows of
    each load that has any, counted in the written files. The loads of a new target are moved into place by the folder;
    in one that has rows already, each partition is replaced on its own, which takes the driver far longer.
    """
    levels = [*PARTITION_COLUMNS, SOURCE_COLUMN]
    stamped = df.withColumn(SOURCE_COLUMN, F.lit(source))
    mode = "append" if _begin(df.sparkSession, target) else "overwrite"
    stamped.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*levels).parquet(target)
    rows = read_partitions(df.sparkSession, target, T.StructType([]), loads, with_source=True).where(F.col(SOURCE_COLUMN) == source)
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy(*PARTITION_COLUMNS).count().collect()}  # one row for each load
    root = qualified(df.sparkSession, target)
    _written_here.update(load_folder(root, stamp, batch) for stamp, batch in counts)
    return counts


def write_append_partitioned(df: DataFrame, target: str, source: str | None = None) -> LoadResult:
    """Append a stamped load as its own ``delta_end_dt``/``curr_batch_id`` partition.

    Writing the same batch again replaces that partition only; with a ``source``, only that source's
    rows in it. An empty load writes nothing.
    """
    rows, stamp, batch = _write(df, target, source)
    return LoadResult(target, "APPEND", stamp, batch, rows)


def write_full_refresh(df: DataFrame, target: str, source: str | None = None) -> LoadResult:
    """Write a new snapshot partition; the ledger then publishes it in place of earlier ones.

    Earlier snapshots stay on storage until vacuumed. An empty snapshot writes nothing, so the
    previous snapshot stays current. With a ``source``, a repeated write replaces only its rows.
    """
    rows, stamp, batch = _write(df, target, source)
    return LoadResult(target, FULL_REFRESH, stamp, batch, rows)


def list_target_files(spark: SparkSession, target: str, target_table: str | None = None) -> DataFrame:
    """The files of a target as a listing: ``path, target_table, delta_end_dt, curr_batch_id,
    file_name, n_rows, length, written_at``.

    ``n_rows`` comes from the Parquet footers (a metadata-only count per file).
    """
    name = target_table or target.rstrip("/").rsplit("/", 1)[-1]
    schema = "path string, target_table string, delta_end_dt string, curr_batch_id bigint, file_name string, " \
             "n_rows bigint, length bigint, written_at timestamp"
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(target)
        .select("path", "length", F.col("modificationTime").alias("written_at"))
        .withColumn("delta_end_dt", F.regexp_extract("path", r"/delta_end_dt=([^/]+)/", 1))
        .withColumn("curr_batch_id", F.regexp_extract("path", r"/curr_batch_id=(-?\d+)/", 1).cast("bigint"))
        .withColumn("file_name", F.substring_index("path", "/", -1))
        .where(F.col("curr_batch_id").isNotNull() & (F.col("delta_end_dt") != ""))
    )
    counts = (
        spark.read.schema(f"{STAMP_COLUMN} string, {BATCH_COLUMN} bigint")
        .option("basePath", target)
        .parquet(target)
        .groupBy(F.col("_metadata.file_name").alias("file_name"), STAMP_COLUMN, BATCH_COLUMN)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return listing.join(counts, ["file_name", STAMP_COLUMN, BATCH_COLUMN], "left").select(
        "path",
        F.lit(name).alias("target_table"),
        STAMP_COLUMN,
        BATCH_COLUMN,
        "file_name",
        F.col("n_rows").cast("bigint"),
        "length",
        "written_at",
    )


def _existing_loads(spark: SparkSession, target: str, loads: Sequence[tuple[str, int]]) -> list[str]:
    """The folders of the given loads that exist; many are looked up in one listing of the target's stamps."""
    folders = [load_folder(target, stamp, batch) for stamp, batch in loads]
    if len(folders) <= 8:
        return [f for f in folders if path_exists(spark, f)]
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{glob_escape(target.rstrip('/'))}/{STAMP_COLUMN}=*/{BATCH_COLUMN}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    present = {"/".join(status.getPath().toString().rsplit("/", 2)[1:]) for status in found}
    return [f for f in folders if "/".join(f.rsplit("/", 2)[1:]) in present]


def read_partitions(
    spark: SparkSession, target: str, schema: T.StructType, loads: Sequence[tuple[str, int]], with_source: bool = False
) -> DataFrame:
    """Rows of the given loads (stamp, batch id) under ``schema`` (plus the two partition columns).

    Only these loads' folders are opened; a load without rows has none. ``with_source`` adds
    ``load_source``, the key of the source that a row came from.
    """
    full = T.StructType(
        list(schema.fields)
        + [
            T.StructField(STAMP_COLUMN, T.StringType(), True),
            T.StructField(BATCH_COLUMN, T.LongType(), True),
            T.StructField(SOURCE_COLUMN, T.StringType(), True),
        ]
    )
    folders = [glob_escape(f) for f in _existing_loads(spark, target, loads)]
    with listed_together(spark, folders):
        rows = spark.read.schema(full).option("basePath", target).parquet(*folders) if folders else spark.createDataFrame([], full)
    return rows if with_source else rows.drop(SOURCE_COLUMN)
