"""Choosing the staged files a load reads.

A file listing is any DataFrame with ``path, folder, file_name, mtime, length`` (plus whatever keys
identify a source, such as ``source_table``): the live listing from
``lakeload.sources.discovery.file_inventory`` or a recorded history of listings. All selection is
by file modification time (mtime) in a half-open window ``start <= mtime < end``; folder dates
play no part.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.columns import MICROS_PER_DAY, folder_date, is_data_file, micros, ts_lit

#: Files and windows meet in stretches of time of this length, so that they join on equal keys.
_STRETCH = 31 * MICROS_PER_DAY


def data_files(files: DataFrame) -> DataFrame:
    """Files a load reads: no ``_`` markers, no ``.`` hidden files, no empty files. Loose files stay."""
    return files.where(is_data_file())


def versions_as_of(files: DataFrame, as_of: datetime | None = None, key: str = "path") -> DataFrame:
    """The version of each path present at ``as_of``: the latest mtime before it (ties: larger ``file_id``).

    With ``as_of`` None every recorded version counts. Requires ``file_id`` when versions can tie.
    """
    if as_of is not None:
        files = files.where(F.col("mtime") < ts_lit(as_of))
    order = F.struct("mtime", "file_id") if "file_id" in files.columns else F.col("mtime")
    return files.groupBy(key).agg(F.max_by(F.struct(*files.columns), order).alias("_v")).select("_v.*")


def mtime_window_filter(files: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Files with ``start <= mtime < end``, exact to the microsecond."""
    return files.where((F.col("mtime") >= ts_lit(start)) & (F.col("mtime") < ts_lit(end)))


def changed_folders(
    files: DataFrame,
    start: datetime,
    end: datetime,
    folder_keys: Sequence[str] = ("source_table", "folder"),
) -> DataFrame:
    """Every file, up to ``end``, of each folder that received at least one file in the window.

    Folder-granular selection suits full refreshes delivered as multi-file folders: when part of a
    snapshot changes, the whole snapshot is read again. It is a left-semi join on the folder keys,
    so each file appears at most once.
    """
    keys = list(folder_keys)
    changed = mtime_window_filter(files, start, end).select(*keys)
    return files.where(F.col("mtime") < ts_lit(end)).join(changed, keys, "left_semi")


def in_windows(files: DataFrame, windows: DataFrame) -> DataFrame:
    """Each file (``path, mtime``, ...) with every window ``[window_start, window_end)`` that holds its mtime."""
    stretches = F.sequence(F.floor(micros("window_start") / _STRETCH), F.floor((micros("window_end") - 1) / _STRETCH))
    cut = windows.where("window_start < window_end").withColumn("stretch", F.explode(stretches))
    inside = (F.col("mtime") >= F.col("window_start")) & (F.col("mtime") < F.col("window_end"))
    return files.withColumn("stretch", F.floor(micros("mtime") / _STRETCH)).join(cut, "stretch").where(inside).drop("stretch")


def missed_files(files: DataFrame, windows: DataFrame) -> DataFrame:
    """Files (``path, folder, mtime``, ...) that no load of the given windows saw, and no later window will take.

    A file lands at its mtime or, if that is later, on the date of its folder. A load saw the files of its window that
    had landed before the window's end. What is newer than the last window is left to the next one.
    """
    last_end = windows.agg(F.max("window_end").alias("last_end"))
    landed = F.greatest("mtime", folder_date("folder"))
    seen = in_windows(files, windows).where(landed < F.col("window_end")).select("path")
    return files.join(F.broadcast(last_end), F.col("mtime") < F.col("last_end")).drop("last_end").join(seen, "path", "left_anti")
