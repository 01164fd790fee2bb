"""Access to the landing-zone tables and to a shared working folder.

The landing zone is described by Parquet tables in one folder, one ``<name>.parquet`` per table:
``containers``, ``load_specs``, ``staged_files``, ``staged_records``, ``batch_log``, ``task_log``
and ``target_files``. Jobs take that folder as an argument.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing-zone table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class LandingTables:
    """Lazy accessors for the landing-zone tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    Only a local-mode session without one gets a private folder; a cluster without one is an error,
    since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; lakeload writes working tables there")
    root = tempfile.mkdtemp(prefix="lakeload-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's working tables, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/lakeload-{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
