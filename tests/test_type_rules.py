"""The type-union rule: its Python and Spark-column forms agree on every set of declared types."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from lakeload.functions.types import evolvable, evolvable_col, union_type_col, union_type_name

TYPES = ["bigint", "boolean", "date", "decimal(18,2)", "double", "float", "int", "string", "timestamp"]


def test_python_and_column_forms_agree(spark):
    sets = [sorted(c) for n in range(1, 4) for c in combinations(TYPES, n)]
    df = spark.createDataFrame([(s,) for s in sets], "types array<string>")
    got = df.select("types", union_type_col(F.col("types")).alias("u"), evolvable_col(F.col("types")).alias("e"))
    for row in got.collect():
        assert row.u == union_type_name(row.types), row.types
        assert row.e == evolvable(row.types), row.types


def test_rule_examples():
    assert union_type_name(["int", "bigint"]) == "bigint"
    assert union_type_name(["float", "double"]) == "double"
    assert union_type_name(["int", "string"]) == "string"
    assert union_type_name(["int", "double"]) is None
    assert union_type_name(["date", "timestamp"]) is None
    assert evolvable(["int", "bigint"]) and not evolvable(["int", "string"])
