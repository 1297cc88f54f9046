"""As-of joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
)

from rosterbridge.operators.joins import lookup


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    period_col: str,
    effective_col: str,
) -> DataFrame:
    """Join each row to its key's latest versions effective at or before its ``period_col``.

    Versions tied on ``effective_col`` all match, and unmatched rows are dropped. Periods should
    be coarse, such as academic terms, so that the calendar bounds the set collected per key
    regardless of how many rows or versions the key has.
    """
    effective_periods = versions.groupBy(*keys).agg(
        collect_set(effective_col).alias("_starts")
    )
    latest_effective = array_max(
        F.filter("_starts", lambda start: start <= col(period_col))
    )
    as_of_df = (
        lookup(df, effective_periods, keys)
        .withColumn(effective_col, latest_effective)
        .drop("_starts")
    )
    return lookup(as_of_df, versions, [*keys, effective_col])


def with_next_event(
    timeline: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    is_event_col: str,
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """Deduplicate rows and add the time of the key's next event, or null if there is none from the
    row's timestamp to ``tolerance`` later, both inclusive. ``is_event_col`` flags the event rows.

    Time is bucketed by the tolerance, and each event is assigned to both its own bucket and the
    previous one. Each row then finds its match in one descending scan of its own bucket, and a
    hot key is partitioned across its buckets.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    bucket_width = max(tolerance_micros, 1)
    micros = unix_micros(timestamp_col)
    bucket = (
        micros - pmod(micros, lit(bucket_width)) - col("_slots_back") * bucket_width
    )
    exploded_df = timeline.distinct().withColumn(
        "_slots_back", explode(when(col(is_event_col), lit([0, 1])).otherwise(lit([0])))
    )
    descending_window = (
        Window.partitionBy(*keys, bucket)
        .orderBy(desc(timestamp_col), desc(is_event_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_event_time = F.min(when(col(is_event_col), col(timestamp_col))).over(
        descending_window
    )
    within_tolerance = unix_micros("_upcoming") - micros <= tolerance_micros
    return (
        exploded_df.withColumn("_upcoming", next_event_time)
        .filter(col("_slots_back") == 0)
        .select(
            *timeline.columns,
            when(within_tolerance, col("_upcoming")).alias(output_col),
        )
    )
