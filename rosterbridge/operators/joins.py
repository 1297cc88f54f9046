"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, xxhash64

_KEY_HASH = "_key_hash"
# Maximum number of keys to broadcast, each as an eight-byte hash.
MAX_BROADCAST_KEYS = 1_000_000
# Maximum number of key ranges to push down to a scan.
MAX_SCAN_RANGES = 256


def _cast_keys_to_match(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the key columns to their types in ``df``, so that equal values have equal hashes."""
    return [col(key).cast(df.schema[key].dataType.simpleString()) for key in keys]


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df``, spreading hot keys across tasks.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise, adaptive execution splits
    skewed partitions, but only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A table that was just grouped by the join key, as most
    lookup tables are, silently disables this optimisation. Adding a hash of the key to the join
    keys gives the join its own partitioning, so both conditions always hold. The hash comes
    first so that the sort compares integers rather than term codes.
    """
    key_hash = F.hash(*_cast_keys_to_match(df, keys))
    return (
        df.withColumn(_KEY_HASH, key_hash)
        .join(lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all columns of ``keys``."""
    return lookup(df, keys.distinct(), keys.columns, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys``. Null keys never match."""
    return lookup(df, keys.distinct(), keys.columns, "left_anti").select(*df.columns)


def flag_present(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row has a match in ``keys``."""
    flagged_df = lookup(
        df, keys.distinct().withColumn(flag_col, lit(True)), keys.columns, "left"
    )
    return flagged_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return a superset of ``semi_join(df, keys)`` without shuffling ``df``.

    Use this when joining a large table to a small one, such as a micro-batch. The keys are counted
    first, and if there are more than ``limit``, ``df`` is returned unfiltered.
    """
    if keys.count() > limit:
        return df
    key_hash = xxhash64(*_cast_keys_to_match(df, keys.columns))
    hashes = broadcast(keys.select(key_hash.alias(_KEY_HASH)))
    return df.join(hashes, key_hash == col(_KEY_HASH), "left_semi")


def _in_any_range(key: str, ranges: Sequence[Sequence]) -> Column:
    """Build a balanced OR tree of range predicates, as a long chain would be too deep for Spark."""
    if len(ranges) < 2:
        return col(key).between(*ranges[0]) if ranges else lit(False)
    return _in_any_range(key, ranges[: len(ranges) // 2]) | _in_any_range(
        key, ranges[len(ranges) // 2 :]
    )


def in_key_ranges(
    df: DataFrame,
    keys: DataFrame,
    bucket: Column | None = None,
    limit: int = MAX_SCAN_RANGES,
) -> DataFrame:
    """Return a superset of the rows matching the single-column ``keys``, using predicate pushdown.

    If the table is stored sorted by that column, only pages with matching values are read. Keys in
    the same ``bucket`` form one range (by default, one per key); adjacent ranges are merged if
    there are more than ``limit``. The column must be a numeric, string or date type.
    """
    (key,) = keys.columns
    buckets = keys.dropna().groupBy(
        (col(key) if bucket is None else bucket).alias("_zone")
    )
    buckets = buckets.agg(F.min(key).alias("low"), F.max(key).alias("high")).drop(
        "_zone"
    )
    ranges = buckets.limit(limit + 1).collect()
    if len(ranges) > limit:
        partitioned_df = buckets.repartitionByRange(limit, "low").withColumn(
            "_zone", spark_partition_id()
        )
        ranges = (
            partitioned_df.groupBy("_zone")
            .agg(F.min("low"), F.max("high"))
            .drop("_zone")
            .collect()
        )
    return df.filter(_in_any_range(key, ranges))
