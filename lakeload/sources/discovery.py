"""Listing staged files with Spark's file index.

``file_inventory`` lists every file under a table's staging root with its modification time and
size, using the ``binaryFile`` source without selecting ``content``: only the listing is read,
never the bytes. Spark lists many folders with a distributed job, so the listing scales with the
number of drop folders. The ``binaryFile`` source itself skips names starting with ``_`` or ``.``
(markers such as ``_SUCCESS``, checksum files) and empty files, which are exactly the files a load
must not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: How many tasks Spark lists given paths with. Its default is a task for each path, up to 10,000.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: How much of the driver's memory Spark may fill with listings for later readers. Each reader here lists anew.
_KEPT_LISTINGS = "spark.sql.hive.filesourcePartitionFileCacheSize"
#: So many paths are worth a listing task of their own.
_PATHS_A_TASK = 200
_listing = Lock()


class SourceNotFound(FileNotFoundError):
    """The staging root of a table does not exist."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def glob_escape(path: str) -> str:
    """Spark treats explicit paths as glob patterns; escape the pattern characters of a real name."""
    out = []
    for ch in path:
        if ch in "[]{}*?\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def table_root(root: str, table: str) -> str:
    """``<root>/<table>``, whether or not the root ends in ``/``."""
    return f"{root.rstrip('/')}/{table}"


@contextmanager
def listing_tasks(spark: SparkSession, most: int | None = None) -> Iterator[None]:
    """Open a reader inside, and Spark lists its files with few tasks (``most``: a few for each core).

    A task costs the driver far more than a path does. The listing is kept by the reader alone. The session's own
    settings are back afterwards.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    with _listing:  # loads run side by side in one session
        before = {name: spark.conf.get(name) for name in (_LISTING_TASKS, _KEPT_LISTINGS)}
        spark.conf.set(_LISTING_TASKS, str(min(tasks, most or tasks, int(before[_LISTING_TASKS]))))
        spark.conf.set(_KEPT_LISTINGS, "0")
        try:
            yield
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for reading file streams, with the settings of ``spark`` but few listing tasks.

    A stream lists each micro-batch's paths while it runs, so the setting must stay; by default each path takes a task.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(_LISTING_TASKS, str(min(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get(_LISTING_TASKS)))))
    return session


@contextmanager
def listed_together(spark: SparkSession, paths: Sequence[str]) -> Iterator[None]:
    """Open a reader on many given paths inside, and each listing task takes a share of them instead of one."""
    if len(paths) <= 4 * spark.sparkContext.defaultParallelism:
        yield
        return
    with listing_tasks(spark, -(-len(paths) // _PATHS_A_TASK)):
        yield


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List the data files under a table root: ``path, folder, file_name, mtime, length``.

    ``folder`` is the path between the root and the file (``""`` for a loose file at the root;
    nested folders such as ``k=v/part`` are kept whole). ``mtime`` is the file system's
    modification time as a timestamp. A missing root raises ``SourceNotFound``.
    """
    if not path_exists(spark, root):
        raise SourceNotFound(f"[PATH_NOT_FOUND] Path does not exist: {root}")
    with listing_tasks(spark):
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(glob_escape(root))
    # Only names are read, so a task can take far more files than one that reads their rows.
    listing = found.select("path", F.col("modificationTime").alias("mtime"), "length").coalesce(4 * spark.sparkContext.defaultParallelism)
    qualified_root = qualified(spark, root)
    rel = F.when(
        F.col("path").startswith(qualified_root + "/"),
        F.expr(f"substring(path, {len(qualified_root) + 2})"),
    ).otherwise(F.col("path"))
    file_name = F.substring_index(rel, "/", -1)
    folder = F.when(F.instr(rel, "/") > 0, F.expr("substring(rel, 1, length(rel) - length(file_name) - 1)")).otherwise(F.lit(""))
    return (
        listing.withColumn("rel", rel)
        .withColumn("file_name", file_name)
        .withColumn("folder", folder)
        .select("path", "folder", "file_name", "mtime", "length")
    )


def row_path() -> Column:
    """The path of the file that a scanned row comes from, written as ``file_inventory`` writes it."""
    encoded = F.regexp_replace(F.input_file_name(), "^file:/+", "file:/")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form Spark reports paths in (``file:/...`` for local paths)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jpath).toString()).rstrip("/")
