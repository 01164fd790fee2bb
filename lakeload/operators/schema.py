"""Union by name and schema evolution of targets."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.types import conform, evolve_struct, merge_load_types, quoted


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name: missing columns read null, duplicates are kept.

    Names match ignoring case and surrounding spaces. Where inputs disagree on a column's type,
    numbers widen and any text makes the column text, cast explicitly before the union; Spark's
    own coercion would otherwise turn ``'02'`` into ``2`` under ANSI mode.
    """
    if not dfs:
        raise ValueError("union_by_name needs at least one DataFrame")
    normed = [df.toDF(*[c.strip().lower() for c in df.columns]) for df in dfs]
    types: dict[str, T.DataType] = {}
    for df in normed:
        for f in df.schema.fields:
            types[f.name] = merge_load_types(types[f.name], f.dataType, f.name) if f.name in types else f.dataType
    conformed = [
        df.select(
            *[
                (conform(quoted(name), df.schema[name].dataType, dt) if name in df.columns else F.lit(None).cast(dt)).alias(name)
                for name, dt in types.items()
            ]
        )
        for df in normed
    ]
    return reduce(DataFrame.unionAll, conformed)


def evolve_schema(df: DataFrame, current_schema: T.StructType | None) -> tuple[DataFrame, T.StructType]:
    """Check a load against the target's stored schema and return ``(df, merged_schema)``.

    New columns extend the target and older rows read null for them; columns the load lacks stay
    in the schema. Integers and floats may widen; any other type change raises ``SchemaConflict``
    before anything is written. ``df`` is returned with columns in trimmed lower case.
    """
    df = df.toDF(*[c.strip().lower() for c in df.columns])
    incoming = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    merged = incoming if current_schema is None else evolve_struct(current_schema, incoming)
    return df, merged


def schema_to_json(schema: T.StructType) -> str:
    return schema.json()


def schema_from_json(text: str | None) -> T.StructType | None:
    if not text:
        return None
    return T.StructType.fromJson(json.loads(text))
