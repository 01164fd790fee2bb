"""Stamping loaded rows with their load window and batch."""

from __future__ import annotations

import re
import zlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.columns import stamp_text

STAMP_COLUMN = "delta_end_dt"
BATCH_COLUMN = "curr_batch_id"
PARTITION_COLUMNS = (STAMP_COLUMN, BATCH_COLUMN)
#: Which source a row of a shared target came from (``source_key``).
SOURCE_COLUMN = "load_source"


def stamp_batch(df: DataFrame, window_end: datetime, batch_id: int) -> DataFrame:
    """Add ``delta_end_dt`` (the window end as a 14-digit ``yyyyMMddHHmmss`` string in UTC) and
    ``curr_batch_id``; a source column of either name is replaced.

    The stamp is formatted once on the driver from an aware instant, so it does not depend on the
    session time zone, and Catalyst folds it into the projection as a constant.
    """
    return df.withColumns(
        {STAMP_COLUMN: F.lit(stamp_text(window_end)), BATCH_COLUMN: F.lit(int(batch_id)).cast("bigint")}
    )


def source_key(source: str) -> str:
    """A short name for a source's location that is safe in a folder name: its last part and a checksum of the whole."""
    name = source.rstrip("/").rsplit("/", 1)[-1]
    return f"{re.sub(r'[^A-Za-z0-9_]', '_', name)}-{zlib.crc32(source.encode()):08x}"
