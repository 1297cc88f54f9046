"""Skew-aware aggregations that spread hot keys across tasks and save other keys a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, rand, when

from rosterbridge.sinks.scratch import materialize

Grouping = Callable[[DataFrame], DataFrame]

# Keys with more rows than this are hot and are spread across tasks.
HOT_KEY_ROWS = 10_000
# Number of sampled rows required to classify a key as hot.
_SAMPLES_PER_HOT_KEY = 50
# Number of narrow rows that one task can sort and aggregate in memory.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class KeyProfile:
    """A table's row count and hot keys."""

    row_count: int
    hot: DataFrame


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to aggregate ``row_count`` rows without spilling.

    Adaptive execution uses compressed size, so it assigns too many narrow rows to each task.
    """
    return max(row_count // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def profile_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> KeyProfile:
    """Count rows and find keys with roughly ``hot_rows`` rows or more, in a single pass.

    Hot keys are detected by sampling; a misclassified key changes the execution path but not the
    result. Unsampled rows are counted as one separate group, so the row count is exact.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    flagged_df = df.select(*keys, (rand(seed=0) < sample_fraction).alias("_drawn"))
    sampled_keys = [when(col("_drawn"), col(key)).alias(key) for key in keys]
    key_counts = flagged_df.groupBy("_drawn", *sampled_keys).count()
    observation = Observation()
    sample_counts = key_counts.observe(
        observation, F.sum("count").alias("rows")
    ).filter("_drawn")
    hot_keys = _find_hot_keys(sample_counts, keys, sample_fraction * hot_rows)
    return KeyProfile(observation.get["rows"] or 0, hot_keys)


def _find_hot_keys(
    sample_counts: DataFrame, keys: Sequence[str], min_count: float
) -> DataFrame:
    """Return the keys sampled at least ``min_count`` times, which are few enough to broadcast.

    The result is materialised so that all consumers see the same keys.
    """
    return broadcast(
        materialize(sample_counts.filter(col("count") >= min_count).select(*keys))
    )


def _split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular-key and hot-key rows. Matching is null-safe, as null can be hot."""
    renamed_keys = hot_keys.toDF(*[f"_hot_{key}" for key in hot_keys.columns])
    join_conditions = [
        col(key).eqNullSafe(col(f"_hot_{key}")) for key in hot_keys.columns
    ]
    return df.join(renamed_keys, join_conditions, "left_anti"), df.join(
        renamed_keys, join_conditions, "left_semi"
    )


def preaggregate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Grouping,
    hot_rows: int = HOT_KEY_ROWS,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Apply ``aggregate`` to hot-key rows and pass all other rows through without a shuffle.

    Use this before an aggregation over all rows that processes each key in a single task. ``df``
    is read more than once, so it should be materialised. Passing its ``profile`` saves one scan.
    """
    profile = profile or profile_keys(df, keys, hot_rows)
    regular_df, hot_df = _split_by_hot_keys(df, profile.hot)
    return regular_df.unionByName(aggregate(hot_df))


def group_and_lookup(
    df: DataFrame,
    aggregate: Grouping,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute ``lookup(aggregate(df), lookup_df, keys, how)``, shuffling each row only once.

    ``aggregate`` must group by columns that include ``keys``, and ``lookup_df`` must have few rows
    per key. Each regular key is aggregated and joined in one task. Hot-key rows are distributed by
    the aggregation, then broadcast-joined to their rows in ``lookup_df``. ``df`` is read more than
    once, so it should be materialised.
    """
    profile = profile_keys(df, keys, hot_rows)
    hot_keys = profile.hot
    num_partitions = estimate_task_count(df.sparkSession, profile.row_count)
    regular_df, hot_df = _split_by_hot_keys(df, hot_keys)
    _, hot_lookup_df = _split_by_hot_keys(lookup_df, hot_keys)
    aggregated_df = aggregate(regular_df.repartition(num_partitions, *keys))
    joined_df = aggregated_df.join(
        lookup_df.repartition(num_partitions, *keys), list(keys), how
    )
    return joined_df.unionByName(
        aggregate(hot_df).join(broadcast(hot_lookup_df), list(keys), how)
    )
