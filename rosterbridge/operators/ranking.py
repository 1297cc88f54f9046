"""Deduplication and ranking operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rosterbridge.functions.columns import ColumnOrName, column
from rosterbridge.operators.joins import lookup
from rosterbridge.sinks.scratch import materialize


def nulls_last(col_name: str) -> list[ColumnOrName]:
    """Return sort expressions that order a column with nulls last."""
    return [isnull(col_name), col_name]


def _keep_extreme(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    sort_col_names = {expr for expr in order if isinstance(expr, str)}
    sort_cols = [
        expr if isinstance(expr, str) else expr.alias(f"_order_{index}")
        for index, expr in enumerate(order)
    ]
    other_cols = [
        name for name in rows.columns if name not in keys and name not in sort_col_names
    ]
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(struct(*sort_cols, *other_cols)).alias("_chosen")
    )
    return aggregated_df.select(*keys, "_chosen.*").select(*rows.columns)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``, with nulls sorting first.

    The remaining columns break ties, so the result never depends on partitioning. This is an
    aggregation: each task shuffles one row per key, regardless of skew. It sorts by the keys,
    which is fastest with the most selective key first.
    """
    return _keep_extreme(F.min, rows, keys, order)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by ``order``. See ``keep_first`` for details."""
    return _keep_extreme(F.max, rows, keys, order)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``row_number_col``.

    Spark applies limits of up to 1000 before the shuffle too, so each task sends at most
    ``limit`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(row_number_col, row_number).filter(
        col(row_number_col) <= limit
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_number_col: str,
    count_col: str,
) -> DataFrame:
    """Add a 1-based row number by ``order`` within each key, and the key's row count.

    A window would sort each key in one task. Instead, rows are range-partitioned and numbered
    within each partition; a window over just the partition sizes computes the offsets. Range
    bounds are sampled, so the partitions are materialised to ensure that a retried task sees the
    same ones. Keys must not be null.
    """
    if not keys:
        constant_key_df = rows.withColumn("_all", lit(True))
        return number_rows(
            constant_key_df, ["_all"], order, row_number_col, count_col
        ).drop("_all")

    sort_key = [*map(col, keys), *map(column, order)]
    partitioned_df = materialize(
        rows.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_size").over(key_window.orderBy("_range")) - col("_size")
    offsets = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_size"), F.min("_place").alias("_first"))
        .select(
            *keys,
            "_range",
            (preceding_count - col("_first") + 1).alias("_offset"),
            F.sum("_size").over(key_window).alias(count_col),
        )
    )
    return lookup(partitioned_df, offsets, [*keys, "_range"]).select(
        *rows.columns, (col("_place") + col("_offset")).alias(row_number_col), count_col
    )
