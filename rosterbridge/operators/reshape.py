"""Helpers for creating, flattening, unioning and counting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def _iter_leaf_columns(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[Column]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_columns(field.dataType, path)
        else:
            yield col(".".join(map(quoted, path))).alias(".".join(path))


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns with dotted names. Arrays are left intact."""
    return df.select(*_iter_leaf_columns(df.schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_counts(keys: DataFrame, on: str, **dfs: DataFrame) -> DataFrame:
    """Add a column to ``keys`` for each named DataFrame, holding its row count per key, or 0."""
    tagged_df = union_by_name(
        df.select(on, lit(1).alias(name)) for name, df in dfs.items()
    )
    counts = tagged_df.groupBy(on).agg(*[count(name).alias(name) for name in dfs])
    return keys.join(counts, on, "left").fillna(0, list(dfs))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
