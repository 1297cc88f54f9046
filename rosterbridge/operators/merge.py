"""Insert-only merge."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from rosterbridge.functions.columns import ColumnOrName
from rosterbridge.operators.ranking import keep_first
from rosterbridge.operators.reshape import union_by_name

_IS_NEW, _APART = "_is_new", "_apart"


def get_rows_to_insert(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    ranges: int | None = None,
    sorted_by: str | None = None,
) -> DataFrame:
    """Return the rows ``MERGE ... WHEN NOT MATCHED THEN INSERT`` would add, in the target schema.

    The source is deduplicated by key, keeping the first row by ``order``. As in SQL, a key
    containing a null never matches, not even its own duplicates, and columns missing from the
    source are set to null.

    With ``ranges``, the output has that many range partitions sorted by key, and the merge and sort
    share one shuffle. All duplicates of a key then go to one task, so a source that may be heavily
    skewed should pass through ``preaggregate_hot_keys`` first.

    Without ``ranges``, ``sorted_by`` sorts the output by a column in a separate shuffle. Rows with
    a null in their key are appended unsorted, so the sort's sampling does not rescan the source.
    """
    # A single predicate on all keys is not pushed below the source's joins, so both branches share shuffles.
    has_null_key = greatest(lit(False), *map(isnull, keys))
    existing_keys = target.select(*keys).distinct()
    if ranges:
        # Give each row with a null in its key a unique id so that it is not deduplicated.
        null_key_id = when(has_null_key, monotonically_increasing_id())
        combined_df = union_by_name(
            [
                source.withColumns({_IS_NEW: lit(True), _APART: null_key_id}),
                existing_keys.dropna(),
            ]
        )
        # Target rows have a null _IS_NEW flag, so they sort first within their key.
        partitioned_df = combined_df.repartitionByRange(ranges, *keys)
        deduplicated_df = keep_first(partitioned_df, [*keys, _APART], [_IS_NEW, *order])
        inserts_df = deduplicated_df.filter(_IS_NEW).sortWithinPartitions(*keys)
    else:
        deduplicated_df = keep_first(source.filter(~has_null_key), keys, order)
        # Both sides now have one row per key and are partitioned by it, so the join has no skew.
        unmatched_df = deduplicated_df.join(existing_keys, list(keys), "left_anti")
        # Explicit per-column null checks let a cached source skip batches that have no nulls.
        null_key_df = source.filter(reduce(or_, map(isnull, keys)))
        inserts_df = (
            unmatched_df.orderBy(sorted_by) if sorted_by else unmatched_df
        ).unionByName(null_key_df)
    source_cols = {name.lower() for name in source.columns}
    return inserts_df.select(
        *[
            (col(field.name) if field.name.lower() in source_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in target.schema
        ]
    )
