"""Column expressions used across the ingestion jobs and reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
Time arithmetic goes through epoch microseconds, which makes every result independent of the
session time zone: windows, stamps and folder dates are all UTC instants.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Ledger and task states.
STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Load types. Only the exact text FULL_REFRESH replaces a table; anything else appends.
FULL_REFRESH = "FULL_REFRESH"
APPEND = "APPEND"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc(ts: datetime) -> datetime:
    """Return ``ts`` as an aware UTC datetime; a naive value is taken to be UTC already."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def stamp_text(ts: datetime) -> str:
    """The 14-digit ``yyyyMMddHHmmss`` stamp of a window end, formatted in UTC."""
    return utc(ts).strftime("%Y%m%d%H%M%S")


def ts_lit(ts: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    micros = int((utc(ts) - EPOCH).total_seconds() * MICROS_PER_SECOND)
    return F.timestamp_micros(F.lit(micros))


def from_micros(value: int) -> datetime:
    """The aware UTC instant of an epoch-microsecond count (collected rows carry no zone)."""
    return EPOCH + timedelta(microseconds=int(value))


def micros(col: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def utc_day_start(col: Column | str) -> Column:
    """Midnight UTC of the day holding the instant ``col``."""
    m = micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_DAY)))


def effective_load_type(load_type: Column | str) -> Column:
    """``FULL_REFRESH`` only when the configured text is exactly that; otherwise ``APPEND``."""
    lt = F.col(load_type) if isinstance(load_type, str) else load_type
    return F.when(lt == F.lit(FULL_REFRESH), F.lit(FULL_REFRESH)).otherwise(F.lit(APPEND))


def effective_load_type_text(load_type: str | None) -> str:
    return FULL_REFRESH if load_type == FULL_REFRESH else APPEND


def is_marker_name(file_name: Column | str) -> Column:
    """File names starting with ``_`` are markers such as ``_SUCCESS``; they carry no rows."""
    return F.col(file_name).startswith("_") if isinstance(file_name, str) else file_name.startswith("_")


def is_data_file(file_name: str = "file_name", length: str = "length") -> Column:
    """A staged file a load reads: not a marker, not hidden, not empty."""
    name = F.col(file_name)
    return ~name.startswith("_") & ~name.startswith(".") & (F.col(length) > 0)


def file_kind(file_name: str = "file_name", length: str = "length", folder: str = "folder") -> Column:
    """Why a load skips or specially treats a file: marker, hidden, empty or loose; null otherwise."""
    name = F.col(file_name)
    return (
        F.when(name.startswith("_"), F.lit("marker"))
        .when(name.startswith("."), F.lit("hidden"))
        .when(F.col(length) == 0, F.lit("empty"))
        .when(F.col(folder) == "", F.lit("loose"))
    )


def table_name_of(path: Column | str) -> Column:
    """The text after the last ``/`` of a target path: the table it names."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def error_class(error: Column | str) -> Column:
    """The text between the first ``[`` and the next ``]`` of an error message, else ``OTHER``."""
    e = F.col(error) if isinstance(error, str) else error
    pattern = r"^[^\[]*\[([^\]]*)\]"
    return F.when(e.rlike(pattern), F.regexp_extract(e, pattern, 1)).otherwise(F.lit("OTHER"))


def folder_date(folder: Column | str) -> Column:
    """Midnight UTC of a drop folder's date.

    Folders are named ``yyyyMMdd``, ``snap_yyyyMMdd`` or ``load_dt=yyyy-MM-dd``; any other name,
    including the empty folder of loose files, gives null.
    """
    f = F.col(folder) if isinstance(folder, str) else folder
    ymd = (
        F.when(f.rlike(r"^\d{8}$"), f)
        .when(f.rlike(r"^snap_\d{8}$"), F.substring(f, 6, 8))
        .when(f.rlike(r"^load_dt=\d{4}-\d{2}-\d{2}$"), F.regexp_replace(F.substring(f, 9, 10), "-", ""))
    )
    return F.try_make_timestamp(
        F.substring(ymd, 1, 4).cast("int"),
        F.substring(ymd, 5, 2).cast("int"),
        F.substring(ymd, 7, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )


def normalized_names(columns: Column | str) -> Column:
    """Header names trimmed and lower-cased, the way loads match columns."""
    c = F.col(columns) if isinstance(columns, str) else columns
    return F.transform(c, lambda x: F.lower(F.trim(x)))


def field_of(fields: Column | str, columns: Column | str, name: str) -> Column:
    """The value of column ``name`` in a staged line.

    ``fields`` holds a line's values in the order of its file's ``columns``. The column is found by
    trimmed, lower-cased name; the value is null when the file lacks the column or the line is short.
    """
    pos = F.array_position(normalized_names(columns), F.lit(name))
    flds = F.col(fields) if isinstance(fields, str) else fields
    return F.when(pos > 0, F.try_element_at(flds, pos.cast("int")))
