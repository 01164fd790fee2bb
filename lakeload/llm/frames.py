"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.sources.tables import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the cluster's shared checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def same(left: Column, right: Column) -> Column:
    """Join condition under which null ids match each other, so that rows without an id are kept."""
    return left.eqNullSafe(right)


def texts_by_id(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The columns that the operators read: doc_id and text (null: empty); those to carry along go in one struct."""
    carried = [F.struct(*carry).alias("carried")] if carry else []
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carried)


def schema_of(df: DataFrame, *columns: str) -> str:
    """The given columns' names and types, to declare what a function of batches returns."""
    return ", ".join(f"{name} {df.schema[name].dataType.simpleString()}" for name in columns if name in df.columns)
