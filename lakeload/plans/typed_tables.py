"""Loading text lines into typed targets, and setting aside the lines that do not fit their declared types."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import field_of
from lakeload.functions.types import quoted, spark_type
from lakeload.plans.landed_lines import for_each, lines_by_source, specs_with_target
from lakeload.sources.discovery import table_root
from lakeload.sources.tables import LandingTables, work_dir

#: How dates, times and truth values are written. Every value is trimmed before, and a blank one is null.
DATE, TIME, TRUTH = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z", r"\A(true|false)\z"
FIELD_COUNT = "field count"


class ColumnCounts(NamedTuple):
    """What a load did with one column: values loaded that are neither null nor empty, lines set aside for it, and the sum of its numbers."""

    n_loaded: int
    n_unfit: int
    total: float | None


def _layout(wanted: T.DataType) -> str:
    """The pattern of texts that may stand for a value of a type; numbers have no more decimals than the type."""
    if isinstance(wanted, T.NumericType):
        scale = wanted.scale if isinstance(wanted, T.DecimalType) else 0
        decimals = r"(\.[0-9]+)?" if isinstance(wanted, T.FractionalType) and not isinstance(wanted, T.DecimalType) else rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
        return rf"\A-?[0-9]+{decimals}\z"
    return {"date": DATE, "timestamp": TIME, "boolean": TRUTH}[wanted.simpleString()]


def typed(text: Column, wanted: T.DataType) -> tuple[Column, Column]:
    """The value that a text stands for, and whether it stands for none although it is not blank.

    Text columns take every value as it is. Times are UTC, whatever the session's time zone.
    """
    if isinstance(wanted, T.StringType):
        return text, F.lit(False)
    trimmed = F.nullif(F.trim(text), F.lit(""))
    value = (F.concat(trimmed, F.lit("Z")) if isinstance(wanted, T.TimestampType) else trimmed).try_cast(wanted)
    if isinstance(wanted, (T.DoubleType, T.FloatType)):
        value = F.when(F.abs(value) < float("inf"), value)
    value = F.when(trimmed.rlike(_layout(wanted)), value)
    return value, trimmed.isNotNull() & value.isNull()


def load_typed(lines: DataFrame, types: Mapping[str, T.DataType], target: str, quarantine: str, whole_lines: bool) -> dict[str, ColumnCounts]:
    """Write the lines (``file_id, columns, fields``) that fit to ``target``, and all others to ``quarantine``.

    Values are found by their file's own header. With ``whole_lines``, a line must have as many fields as its header. The
    quarantine keeps ``file_id, columns, fields``, the columns that are ``unfit``, and the ``reason`` in words. The writes
    count the values of each column as they go, so neither table is read again, nor are the lines if all of them fit.
    """
    line = ["file_id", "columns", "fields"]
    texts = lines.select(*line, *[field_of("fields", "columns", name.strip().lower()).alias(f"text.{name}") for name in types])
    parts = {name: typed(quoted(f"text.{name}"), wanted) for name, wanted in types.items()}
    unfit = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, (_, bad) in parts.items()]).cast("array<string>"), lambda name: name.isNotNull())
    uneven = (F.size("fields") != F.size("columns")) & F.lit(whole_lines)
    judged = texts.select(*line, unfit.alias("unfit"), uneven.alias("uneven"), *[value.alias(f"value.{name}") for name, (value, _) in parts.items()])
    fits = (F.size("unfit") == 0) & ~F.col("uneven")

    def measured(name: str, wanted: T.DataType) -> list[Column]:
        value = F.when(fits, quoted(f"value.{name}"))
        filled = F.count_if(value != "" if isinstance(wanted, T.StringType) else value.isNotNull()).alias(f"filled.{name}")
        exact = value.cast("decimal(20,0)") if isinstance(wanted, T.IntegralType) else value  # sums of large keys pass 64 bits
        return [filled, F.sum(exact).cast("double").alias(f"total.{name}")] if isinstance(wanted, T.NumericType) else [filled]

    # Counting all lines before they are filtered also has Spark type each value once, not again for the filter.
    loading, rejecting = Observation(), Observation()
    counted = judged.observe(loading, F.count_if(~fits).alias("aside"), *[count for name, wanted in types.items() for count in measured(name, wanted)])
    counted.where(fits).select(*[quoted(f"value.{name}").alias(name) for name in types]).write.mode("overwrite").parquet(target)
    loaded, bad = loading.get, {}

    reason = F.concat_ws(", ", F.when(F.col("uneven"), FIELD_COUNT), "unfit").alias("reason")
    if loaded["aside"]:
        counted = judged.observe(rejecting, *[F.count_if(F.array_contains("unfit", name)).alias(name) for name in types])
        counted.where(~fits).select(*line, "unfit", reason).write.mode("overwrite").parquet(quarantine)
        bad = rejecting.get
    else:
        judged.select(*line, "unfit", reason).limit(0).write.mode("overwrite").parquet(quarantine)
    return {name: ColumnCounts(loaded[f"filled.{name}"], bad.get(name, 0), loaded.get(f"total.{name}")) for name in types}


def load_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every source with a target under the types in ``source_columns``, and count what the targets hold.

    Returns ``column_id, spec_id, column_name, n_loaded, n_unfit, total``: the values loaded that are neither null nor
    empty, the lines set aside for this column's value, and the sum of a numeric column.
    """
    tables = LandingTables(spark, tables_dir)
    specs = specs_with_target(tables)
    declared: dict[int, list] = {}
    for column in tables.source_columns.orderBy("position", "column_id").collect():  # one row for each configured column
        declared.setdefault(column.spec_id, []).append(column)
    lines, out, quarantine = lines_by_source(spark, tables, specs), work_dir(spark, "targets"), work_dir(spark, "quarantine")

    def load(spec) -> list[tuple]:
        columns = declared[spec.spec_id]
        types = {c.column_name: spark_type(c.data_type) for c in columns}
        target, aside = table_root(out, spec.target_table), table_root(quarantine, spec.source_table)
        counts = load_typed(lines.where(F.col("spec_id") == spec.spec_id), types, target, aside, spec.format.strip().lower() == "csv")
        return [(c.column_id, spec.spec_id, c.column_name, *counts[c.column_name]) for c in columns]

    done = [row for rows in for_each([s for s in specs if s.spec_id in declared], load) for row in rows]
    return spark.createDataFrame(done, "column_id bigint, spec_id bigint, column_name string, n_loaded bigint, n_unfit bigint, total double")


TYPED_COLUMNS_SQL = r"""
WITH s AS (SELECT spec_id, container_key, source_table, lower(trim(format)) = 'csv' AS csv FROM load_specs
           WHERE container_key IN (SELECT container_key FROM containers WHERE role = 'target')),
  l AS (SELECT s.spec_id, row_number() OVER () AS line, f.columns, r.fields, csv AND len(r.fields) <> len(f.columns) AS uneven
        FROM staged_records r JOIN staged_files f USING (file_id) JOIN s USING (container_key, source_table)
        WHERE f.columns IS NOT NULL AND f.length > 0 AND left(f.file_name, 1) NOT IN ('_', '.')),
  v AS (SELECT l.line, l.uneven, c.*, l.fields[list_position(list_transform(l.columns, lambda x: lower(trim(x))), lower(trim(c.column_name)))] AS raw
        FROM l JOIN source_columns c USING (spec_id)),
  t AS (SELECT *, nullif(trim(raw), '') AS x FROM v),
  j AS (SELECT *, CASE WHEN data_type = 'string' OR x IS NULL THEN false
      WHEN data_type = 'date' THEN NOT regexp_full_match(x, '\d{4}-\d\d-\d\d') OR try_cast(x AS DATE) IS NULL
      WHEN data_type = 'timestamp' THEN NOT regexp_full_match(x, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?') OR try_cast(x AS TIMESTAMP) IS NULL
      WHEN data_type = 'boolean' THEN x NOT IN ('true', 'false')
      WHEN data_type = 'bigint' THEN NOT regexp_full_match(x, '-?\d+') OR try_cast(x AS BIGINT) IS NULL
      WHEN data_type = 'double' THEN NOT regexp_full_match(x, '-?\d+(\.\d+)?') OR try_cast(x AS DOUBLE) IS NULL
      ELSE NOT regexp_full_match(x, '-?\d+(\.\d{1,2})?') OR try_cast(x AS DECIMAL(18, 2)) IS NULL END AS unfit FROM t),
  k AS (SELECT *, uneven OR bool_or(unfit) OVER (PARTITION BY line) AS aside FROM j)
SELECT c.column_id, c.spec_id, c.column_name,
       count(*) FILTER (WHERE NOT aside AND CASE WHEN c.data_type = 'string' THEN raw <> '' ELSE x IS NOT NULL END) AS n_loaded,
       count(*) FILTER (WHERE unfit) AS n_unfit,
       sum(CASE WHEN NOT aside AND c.data_type IN ('bigint', 'double', 'decimal(18,2)') THEN try_cast(x AS DOUBLE) END) AS total
FROM source_columns c JOIN s USING (spec_id) LEFT JOIN k USING (column_id) GROUP BY ALL
"""
