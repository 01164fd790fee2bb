"""Type rules for aligning drifting source schemas.

Two rules are kept apart on purpose:

* Within one load, files may disagree on a column's type. Numbers take the type that holds both, and
  a column that is text in any file becomes text (an integer becomes its decimal text). Structs,
  lists and maps are merged part by part. Any other mix cannot be loaded.
* Across loads of one target, the stored Parquet must stay readable under one merged schema. Only
  additions and the integer and float widenings qualify; any other change fails the load before
  it writes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = frozenset({"int", "bigint"})
FLOAT_TYPES = frozenset({"float", "double"})

_DECLARED = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


class SchemaConflict(ValueError):
    """Raised when columns cannot be aligned without losing or corrupting values."""


def spark_type(declared: str) -> T.DataType:
    """The Spark type for a declared type name such as ``int`` or ``decimal(18,2)``."""
    name = declared.strip().lower()
    if name in _DECLARED:
        return _DECLARED[name]
    return T._parse_datatype_string(declared.strip())


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def union_type_name(types: Iterable[str]) -> str | None:
    """The type one load reads a column as, given the types its files declare; None if none fits."""
    ts = {t.strip().lower() for t in types if t is not None}
    if not ts:
        return None
    if len(ts) == 1:
        return next(iter(ts))
    if ts <= INTEGER_TYPES:
        return "bigint"
    if ts <= FLOAT_TYPES:
        return "double"
    if "string" in ts:
        return "string"
    return None


def evolvable(types: Iterable[str]) -> bool:
    """Whether stored data of these types can be read back under one widened type."""
    ts = {t.strip().lower() for t in types if t is not None}
    return len(ts) <= 1 or ts <= INTEGER_TYPES or ts <= FLOAT_TYPES


def _all_in(types: Column, allowed: frozenset[str]) -> Column:
    return F.forall(types, lambda t: t.isin(*sorted(allowed)))


def union_type_col(types: Column) -> Column:
    """``union_type_name`` as a column expression over a sorted array of distinct type names."""
    return (
        F.when(F.size(types) == 1, F.element_at(types, 1))
        .when(_all_in(types, INTEGER_TYPES), F.lit("bigint"))
        .when(_all_in(types, FLOAT_TYPES), F.lit("double"))
        .when(F.array_contains(types, "string"), F.lit("string"))
    )


def evolvable_col(types: Column) -> Column:
    return (F.size(types) <= 1) | _all_in(types, INTEGER_TYPES) | _all_in(types, FLOAT_TYPES)


def _decimal_digits(number: T.DataType) -> tuple[int, int]:
    """Digits before and after the decimal point."""
    if isinstance(number, T.DecimalType):
        return number.precision - number.scale, number.scale
    return {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}[type_name(number)], 0


def wider_number(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds the numbers of both; None if no decimal is wide enough or one is no number."""
    if not isinstance(a, T.NumericType) or not isinstance(b, T.NumericType):
        return None
    if a == b:
        return a
    if {type_name(a), type_name(b)} & FLOAT_TYPES:
        return T.DoubleType()
    if isinstance(a, T.IntegralType) and isinstance(b, T.IntegralType):
        return max(a, b, key=_decimal_digits)
    whole, scale = map(max, zip(_decimal_digits(a), _decimal_digits(b)))
    return T.DecimalType(whole + scale, scale) if whole + scale <= 38 else None


def _merge_parts(a: T.DataType, b: T.DataType, column: str, merge) -> T.DataType | None:
    """Merge two structs, lists or maps part by part; None for other types."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        other = {f.name.lower(): f for f in b.fields}
        fields = []
        for f in a.fields:
            match = other.pop(f.name.lower(), None)
            fields.append(T.StructField(f.name, merge(f.dataType, match.dataType, f"{column}.{f.name}") if match else f.dataType))
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in other.values()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merge(a.elementType, b.elementType, column))
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return T.MapType(merge(a.keyType, b.keyType, column), merge(a.valueType, b.valueType, column))
    return None


def conform(value: Column, source: T.DataType, wanted: T.DataType) -> Column:
    """``value`` as the type ``wanted``. Struct fields go by name, ignoring case; those it lacks are null."""
    if type_name(source) == type_name(wanted):
        return value
    if isinstance(source, T.StructType) and isinstance(wanted, T.StructType):
        known = {f.name.lower(): f for f in source.fields}
        fields = []
        for f in wanted.fields:
            own = known.get(f.name.lower())
            part = conform(value.getField(own.name), own.dataType, f.dataType) if own else F.lit(None).cast(f.dataType)
            fields.append(part.alias(f.name))
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source, T.ArrayType) and isinstance(wanted, T.ArrayType):
        return F.transform(value, lambda x: conform(x, source.elementType, wanted.elementType))
    if isinstance(source, T.MapType) and isinstance(wanted, T.MapType):
        return F.map_from_entries(F.transform(F.map_entries(value), lambda e: F.struct(
            conform(e["key"], source.keyType, wanted.keyType), conform(e["value"], source.valueType, wanted.valueType))))
    return value.cast(wanted)


def quoted(name: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def merge_load_types(a: T.DataType, b: T.DataType, column: str) -> T.DataType:
    """Merge two types of one column within a load (see the module docstring)."""
    if a == b:
        return a
    whole = _merge_parts(a, b, column, merge_load_types) or wider_number(a, b)
    if whole is not None:
        return whole
    merged = union_type_name([type_name(a), type_name(b)])
    if merged is None:
        raise SchemaConflict(f"[CANNOT_MERGE_SCHEMAS] column {column!r}: {type_name(a)} and {type_name(b)}")
    return spark_type(merged)


def merge_stored_types(stored: T.DataType, incoming: T.DataType, column: str) -> T.DataType:
    """Merge a target's stored type with a new load's type (see the module docstring)."""
    if stored == incoming:
        return stored
    if isinstance(stored, T.StructType) and isinstance(incoming, T.StructType):
        return evolve_struct(stored, incoming)
    parts = _merge_parts(stored, incoming, column, merge_stored_types)
    if parts is not None:
        return parts
    pair = [type_name(stored), type_name(incoming)]
    if evolvable(pair):
        return spark_type(union_type_name(pair))
    raise SchemaConflict(
        f"[CANNOT_MERGE_SCHEMAS] column {column!r}: stored {type_name(stored)}, incoming {type_name(incoming)}"
    )


def evolve_struct(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """Target schema after a load: stored fields first, widened where allowed, new fields appended."""
    by_name = {f.name.lower(): f for f in incoming.fields}
    fields = []
    seen = set()
    for f in stored.fields:
        key = f.name.lower()
        seen.add(key)
        if key in by_name:
            fields.append(T.StructField(f.name, merge_stored_types(f.dataType, by_name[key].dataType, f.name), True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    for f in incoming.fields:
        if f.name.lower() not in seen:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)
