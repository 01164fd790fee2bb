"""Reading staged files of any built-in format, column by column name.

Staged files drift: columns are added, dropped and reordered, header names change case or gain
padding, and types widen or change. Reading many such files as one Spark scan is unsafe (a CSV
scan assigns values by position from the first header it sees), so a read happens in three steps:

1. **Probe** each file's own column names and declared types. This is a ``mapInPandas`` task per
   batch of files that opens only the file's header line or footer, so it runs on the executors and
   costs a few bytes per file, never a pass over the data.
2. **Group** files with identical (names, types): drift produces a handful of variants, so the
   groups are few. Their paths (not rows) come back to the driver, as a file scan needs them anyway.
   JSON lines have no header: Spark infers one schema from all of a load's files, which it splits over tasks.
3. **Scan** each group with one native reader under its own schema, rename its columns to trimmed,
   lower-cased names, cast to the load's merged schema, and union the groups.

Every payload row stays in the JVM: vectorized Parquet and ORC readers, the CSV and JSON parsers,
and casts inside whole-stage code generation.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.types import SchemaConflict, conform, merge_load_types, quoted, spark_type
from lakeload.sources.discovery import glob_escape, listed_together

FORMATS = ("csv", "parquet", "orc", "json", "text", "xml")
# Formats whose column names (and types) are read from each file's header line or footer.
PROBED_FORMATS = ("csv", "parquet", "orc", "text")

#: A task that reads many small files takes about so many of them, or so many bytes.
_FILES_A_TASK = 256
_BYTES_A_TASK = 128 * 2**20

PROBE_SCHEMA = "path string, columns array<string>, column_types array<string>"


@dataclass(frozen=True)
class FileGroup:
    """Files sharing one exact header and declared types."""

    columns: tuple[str, ...]
    types: tuple[str, ...] | None
    paths: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c.strip().lower() for c in self.columns]


def normalize_format(fmt: str) -> str:
    """Format names are matched ignoring case; any name Spark does not know fails at read time."""
    return fmt.strip().lower()


#: Text files are compressed if their names end so, as Spark's own readers take it.
COMPRESSION_BY_ENDING = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}

# --- probing ------------------------------------------------------------------------------------


def _open(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem().open_input_file(local)
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _open_text(path: str) -> io.TextIOWrapper:
    """A text file as a stream of characters, decompressed by the ending of its name."""
    import pyarrow as pa

    raw = _open(path)
    codec = next((name for end, name in COMPRESSION_BY_ENDING.items() if path.lower().endswith(end)), None)
    return io.TextIOWrapper(pa.CompressedInputStream(raw, codec) if codec else raw, encoding="utf-8", newline="")


def _arrow_type_name(t) -> str:
    import pyarrow as pa

    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    nested = None
    if pa.types.is_struct(t):
        nested = "struct<" + ",".join(f"`{f.name.replace('`', '``')}`:{_arrow_type_name(f.type)}" for f in t) + ">"
    elif pa.types.is_map(t):
        nested = f"map<{_arrow_type_name(t.key_type)},{_arrow_type_name(t.item_type)}>"
    elif pa.types.is_list(t) or pa.types.is_large_list(t):
        nested = f"array<{_arrow_type_name(t.value_type)}>"
    # Spark reads all other types with the file's own schema; they stay opaque here.
    return nested if nested and "other:" not in nested else f"other:{t}"


def probe_one(path: str, fmt: str) -> tuple[list[str] | None, list[str] | None]:
    """Column names and declared types of one file, read from its header line or footer."""
    if fmt not in PROBED_FORMATS:
        return None, None
    if fmt == "text":
        return ["value"], ["string"]
    if fmt == "parquet":
        import pyarrow.parquet as pq

        with _open(path) as f:
            schema = pq.read_schema(f)
        return list(schema.names), [_arrow_type_name(t) for t in schema.types]
    if fmt == "orc":
        import pyarrow.orc as orc

        with _open(path) as f:
            schema = orc.ORCFile(f).schema
        return list(schema.names), [_arrow_type_name(t) for t in schema.types]
    with _open_text(path) as lines:  # the whole first record; its quoted names may hold line breaks
        header = next(csv.reader(lines), [])
    return header, ["string"] * len(header)


def _probe_batches(fmt: str):
    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cols, types = [], []
            for p in pdf["path"]:
                c, t = probe_one(p, fmt)
                cols.append(c)
                types.append(t)
            yield pd.DataFrame({"path": pdf["path"], "columns": cols, "column_types": types})

    return probe


def probe_schemas(files: DataFrame, fmt: str) -> DataFrame:
    """``path, columns, column_types`` for every file in ``files`` (which needs ``path``)."""
    fmt = normalize_format(fmt)
    if fmt == "text" or fmt not in PROBED_FORMATS:  # the same for every file: none is opened
        alike = [F.array(*map(F.lit, names)) if names else F.lit(None).cast("array<string>") for names in probe_one("", fmt)]
        return files.select("path", alike[0].alias("columns"), alike[1].alias("column_types"))
    return files.select("path").mapInPandas(_probe_batches(fmt), PROBE_SCHEMA)


def group_files(probed: DataFrame) -> list[FileGroup]:
    """Files grouped by exact header and types; groups and their paths are sorted for stable plans."""
    rows = (
        probed.groupBy("columns", "column_types")
        .agg(F.array_sort(F.collect_list("path")).alias("paths"))
        .collect()
    )
    groups = [
        FileGroup(tuple(r["columns"] or ()), tuple(r["column_types"]) if r["column_types"] is not None else None, tuple(r["paths"]))
        for r in rows
    ]
    return sorted(groups, key=lambda g: g.paths[0])


# --- schemas ------------------------------------------------------------------------------------


def merged_schema(groups: Sequence[FileGroup], declared: T.StructType | None = None) -> T.StructType:
    """The schema one load reads: every column of every group, by trimmed lower-case name.

    Types merge by the within-load rule (numbers widen, any text makes text). A ``declared``
    schema, when given, fixes the types and the leading column order.
    """
    fields: dict[str, T.DataType] = {}
    if declared is not None:
        for f in declared.fields:
            fields[f.name.strip().lower()] = f.dataType
    fixed = set(fields)
    for g in groups:
        if g.types is None:
            for name in g.names:
                fields.setdefault(name, T.StringType())
            continue
        for name, t in zip(g.names, g.types):
            if name in fixed:
                continue
            if t == "null":
                fields.setdefault(name, None)
                continue
            dt = spark_type(t) if not t.startswith("other:") else T.StringType()
            known = fields.get(name)
            fields[name] = merge_load_types(known, dt, name) if known is not None else dt
    return T.StructType([T.StructField(n, t or T.StringType(), True) for n, t in fields.items()])


def _check_unique(names: Sequence[str], where: str) -> None:
    seen = set()
    for n in names:
        if n in seen:
            raise SchemaConflict(f"[DUPLICATE_COLUMN] column {n!r} appears twice in {where}")
        seen.add(n)


# --- scanning -----------------------------------------------------------------------------------


def csv_options(**overrides) -> dict:
    """Options for RFC 4180 CSV with a header row: quoted fields may hold commas, quotes (doubled)
    and line breaks, so files are parsed whole (``multiLine``)."""
    opts = {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "quote": '"',
        "mode": "PERMISSIVE",
        "encoding": "UTF-8",
    }
    opts.update({k: str(v) for k, v in overrides.items()})
    return opts


def scan_group(spark: SparkSession, fmt: str, group: FileGroup, target: T.StructType, **options) -> DataFrame:
    """Scan one group of same-schema files and conform it to ``target`` (names and types)."""
    fmt = normalize_format(fmt)
    names = group.names
    _check_unique(names, group.paths[0])
    paths = [glob_escape(p) for p in group.paths]
    if fmt == "csv":
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(names))])
        with listed_together(spark, paths):
            df = spark.read.options(**csv_options(**options)).schema(schema).csv(paths).toDF(*names)
    elif fmt == "text":
        with listed_together(spark, paths):
            df = spark.read.options(**options).text(paths).toDF("value")
    elif fmt in ("parquet", "orc"):
        raw = T.StructType(
            [
                T.StructField(c, spark_type(t) if not t.startswith("other:") and t != "null" else T.StringType(), True)
                for c, t in zip(group.columns, group.types or ["string"] * len(names))
            ]
        )
        reader = spark.read.options(**options)
        if not any(t.startswith("other:") for t in (group.types or ())):
            reader = reader.schema(raw)
        with listed_together(spark, paths):
            df = (reader.parquet(*paths) if fmt == "parquet" else reader.orc(paths)).toDF(*names)
    else:
        raise ValueError(f"{fmt} files are not read by their own header")
    present = set(df.columns)
    return df.select(
        *[
            (conform(quoted(f.name), df.schema[f.name].dataType, f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )


def scan_files(
    spark: SparkSession,
    fmt: str,
    files: DataFrame,
    declared: T.StructType | None = None,
    **options,
) -> DataFrame:
    """Read the files listed in ``files`` (a DataFrame with ``path``), each by its own header.

    Returns one DataFrame: the union of all files' rows (duplicates kept) under the merged schema,
    columns named in trimmed lower case. With no files, an empty DataFrame of ``declared`` (or with
    no columns).
    """
    fmt = normalize_format(fmt)
    groups = group_files(probe_schemas(files, fmt))
    return scan_groups(spark, fmt, groups, declared, scan_tasks(files, groups), **options)


def scan_tasks(files: DataFrame, groups: Sequence[FileGroup]) -> int | None:
    """How many tasks read very many small files; None leaves it to Spark, which gives a task at most 32 of them.

    Each task reports to the driver, which keeps that. Files whose ``length`` is not known are left to Spark, too.
    """
    fewest = 4 * files.sparkSession.sparkContext.defaultParallelism
    n_files = sum(len(g.paths) for g in groups)
    if n_files <= 32 * fewest or "length" not in files.columns:
        return None
    size = files.agg(F.sum("length")).first()[0] or 0
    return max(fewest, -(-n_files // _FILES_A_TASK), -(-size // _BYTES_A_TASK))


def scan_groups(
    spark: SparkSession,
    fmt: str,
    groups: Sequence[FileGroup],
    declared: T.StructType | None = None,
    tasks: int | None = None,
    **options,
) -> DataFrame:
    """The rows of all groups under their merged schema, read by at most ``tasks`` tasks if that is given."""
    target = merged_schema(groups, declared)
    if not groups:
        return spark.createDataFrame([], target)
    if fmt == "json":
        return _scan_json(spark, [p for g in groups for p in g.paths], declared, tasks, **options)
    if fmt not in PROBED_FORMATS:
        return _scan_unprobed(spark, fmt, [p for g in groups for p in g.paths], declared, **options)
    parts = [scan_group(spark, fmt, g, target, **options) for g in groups]
    rows = reduce(DataFrame.unionAll, parts)
    return rows.coalesce(tasks) if tasks else rows


def _inferred_fields(spark: SparkSession, lines: DataFrame, **options) -> list[T.StructField]:
    """The fields that Spark infers from JSON lines, keys that differ in case apart."""
    exact = spark.newSession()  # a session of its own, as its setting must not reach the caller's queries
    exact.conf.set("spark.sql.caseSensitive", "true")
    # From lines, not from paths: given paths, the inference reads every file again for each name with brackets.
    texts = getattr(lines._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(exact.read.options(**options)._jreader.json(texts), exact).schema.fields


def _scan_json(
    spark: SparkSession, paths: Sequence[str], declared: T.StructType | None, tasks: int | None = None, **options
) -> DataFrame:
    """JSON lines under the schema that Spark infers from all files, with declared types applied.

    Keys that differ in case or padding only are one column, which takes the value that a line has. Objects that are
    empty in every line, which Spark leaves out, are text. A line that is no JSON object keeps its text in Spark's
    ``_corrupt_record``.
    """
    paths = [glob_escape(p) for p in sorted(paths)]
    with listed_together(spark, paths):
        lines = spark.read.text(paths).where(F.trim("value") != "")
    if tasks:
        lines = lines.coalesce(tasks)
    types = {f.name.strip().lower(): f.dataType for f in declared.fields} if declared else {}
    # As many as columns; None stands for lines that hold no JSON object or an empty one.
    keys = {r[0] for r in lines.select(F.explode_outer(F.json_object_keys("value"))).distinct().collect()}
    if all(key is not None and key.strip().lower() in types for key in keys):
        found = []  # every type is declared, so there is none to infer
    else:
        found = _inferred_fields(spark, lines, **options)
    found += [T.StructField(key, T.StringType()) for key in sorted(keys - {None} - {f.name for f in found})]
    fixed, places = set(types), {name: [] for name in types}
    for place, f in enumerate(found):
        name = f.name.strip().lower()
        places.setdefault(name, []).append(f"_{place}")
        if name not in fixed:
            types[name] = merge_load_types(types.get(name, f.dataType), f.dataType, name)
    # JSON has no type for times, so the declared types drive parsing, in UTC.
    record = T.StructType([T.StructField(f.name, types[f.name.strip().lower()]) for f in found])
    parsed = lines.select(F.from_json("value", record, {"timeZone": "UTC", **options}).alias("record")).select("record.*")
    parsed = parsed.toDF(*[f"_{place}" for place in range(len(found))])
    return parsed.select(*[F.coalesce(*places[name], F.lit(None)).cast(t).alias(name) for name, t in types.items()])


def _scan_unprobed(
    spark: SparkSession, fmt: str, paths: Sequence[str], declared: T.StructType | None, **options
) -> DataFrame:
    """Formats whose columns cannot be probed from a header or footer (XML, Avro, ...): one scan
    with Spark's own schema inference, names in trimmed lower case, declared types applied."""
    with listed_together(spark, paths):
        df = spark.read.format(fmt).options(**options).load([glob_escape(p) for p in sorted(paths)])
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    if declared is None:
        return df
    types = {f.name.strip().lower(): f.dataType for f in declared.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def scan_csv(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """CSV files with a header row, every column text, each file matched by its own header."""
    return scan_files(spark, "csv", spark.createDataFrame([(p,) for p in paths], "path string"), **options)


def scan_parquet(spark: SparkSession, paths: Sequence[str], declared: T.StructType | None = None) -> DataFrame:
    """Parquet files with their own typed schemas, aligned by name and widened across files."""
    return scan_files(spark, "parquet", spark.createDataFrame([(p,) for p in paths], "path string"), declared)


def scan_by_format(
    spark: SparkSession, fmt: str, paths: Sequence[str], declared: T.StructType | None = None, **options
) -> DataFrame:
    """Choose the reader from a format name, ignoring case."""
    return scan_files(spark, fmt, spark.createDataFrame([(p,) for p in paths], "path string"), declared, **options)
