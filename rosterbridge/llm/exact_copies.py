"""Exact deduplication by tree-merging sorted runs of digests, using only built-in expressions.

Each input partition sorts its digests into runs. At every level of a binomial tree, ``fan_in``
adjacent ranks send their runs to the lowest rank, which merges them and keeps one entry per
text with its minimum id and row count. This bounds skew: a text with a billion duplicates adds
at most ``fan_in`` entries to a merge. Every level also narrows each run's digest range by a
factor of ``fan_in``, so run length stays stable up to the root.

To guard against hash collisions, entries are merged only if their digest, length and independent
checksum all match, and a row is dropped only after a bytewise comparison with the retained row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_list,
    conv,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_replace,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rosterbridge.functions.columns import evaluate_once
from rosterbridge.llm.documents import (
    digest_of,
    deduplicate_by_key,
    restore_columns,
    select_aliased,
    add_working_columns,
    text_or_empty,
)
from rosterbridge.operators.joins import anti_join, flag_present, lookup
from rosterbridge.sinks.scratch import materialize, release

_FINGERPRINT_COLUMNS = ("prefix", "digest", "n_bytes", "checksum")
_PREFIX_BITS = 60


def normalised_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    # Most runs are already a single space, so the pattern skips those.
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _spelling() -> Column:
    """Return the raw text's digest, a join key that lets later passes skip normalisation."""
    return digest_of(text_or_empty())


def _build_leaves(docs: DataFrame) -> DataFrame:
    """Return each row's tree ``rank``, ``doc_id``, ``spelling`` and ``_FINGERPRINT_COLUMNS``."""
    keys = {
        "rank": spark_partition_id(),
        "doc_id": col("doc_id"),
        "spelling": _spelling(),
    }
    hex_prefix = substring(F.hex("digest"), 1, _PREFIX_BITS // 4)
    fingerprint = {
        "prefix": conv(hex_prefix, 16, 10).cast("long"),
        "n_bytes": octet_length("normal"),
        "checksum": xxhash64("normal"),
    }
    texts = select_aliased(docs, **keys, normal=normalised_text())
    hashed = texts.withColumn("digest", digest_of(col("normal")))
    return hashed.withColumns(fingerprint).drop("normal")


def _prefix_bucket(prefix: Column, bits: int) -> Column:
    return shiftright(prefix, max(0, _PREFIX_BITS - bits))


def _collapse_duplicates(merged: Column, fan_in: int) -> Column:
    """Deduplicate a sorted run, keeping each text's first entry and summing its row counts."""

    def aggregate_if_first(entry: Column, index: Column) -> Column:
        matches = F.filter(
            F.slice(merged, index + 1, fan_in), lambda other: other.text == entry.text
        )
        total = aggregate(
            matches, lit(0).cast("long"), lambda acc, other: acc + other.rows
        )
        is_first = ~get(merged, index - 1).text.eqNullSafe(entry.text)
        return when(is_first, entry.withField("rows", total))

    return array_compact(transform(merged, aggregate_if_first))


def _merge_level(runs: DataFrame, fan_in: int, bits: int) -> DataFrame:
    """Bucket runs by the leading ``bits`` bits of the digest and merge across adjacent ranks."""
    buckets = array_distinct(
        transform("run", lambda entry: _prefix_bucket(entry.text.prefix, bits))
    )
    bucket_entries = F.filter(
        "run", lambda entry: _prefix_bucket(entry.text.prefix, bits) == col("range")
    )
    # Spark's array sort detects presorted runs and merges them.
    merged = sort_array(flatten(collect_list("piece")))
    return (
        runs.withColumn("range", explode(buckets))
        .select(
            floor(col("rank") / fan_in).alias("rank"),
            "range",
            bucket_entries.alias("piece"),
        )
        .groupBy("rank", "range")
        .agg(
            evaluate_once(
                merged, lambda entries: _collapse_duplicates(entries, fan_in)
            ).alias("run")
        )
    )


def _tree_merge(leaves: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    """Return ``_FINGERPRINT_COLUMNS``, ``keep_id`` and ``rows`` per distinct normalised text."""
    partition_stats = (
        leaves.groupBy("rank").count().agg(F.max("rank") + 1, F.max("count")).first()
    )
    n_ranks = partition_stats[0] or 1
    max_partition_rows = partition_stats[1] or 1
    bits = max(0, math.ceil(math.log2(max_partition_rows / run_entries)))

    fingerprint = struct(*_FINGERPRINT_COLUMNS).alias("text")
    entry = struct(fingerprint, isnull("keep_id").alias("lacks_id"), "keep_id", "rows")
    runs = (
        leaves.groupBy("rank", *_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("rows"))
        .groupBy("rank", _prefix_bucket(col("prefix"), bits).alias("range"))
        .agg(sort_array(collect_list(entry)).alias("run"))
    )
    while n_ranks > 1:
        n_ranks = math.ceil(n_ranks / fan_in)
        bits = bits + math.ceil(math.log2(fan_in))
        runs = _merge_level(runs, fan_in, bits)
    return runs.select(inline("run")).select("text.*", "keep_id", "rows")


def _verify_duplicates(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Check the grouped raw-text variants for hash collisions and materialize the result.

    ``differ`` flags variants whose normalised bytes do not match the group's retained text.
    """
    texts = select_aliased(
        docs, spelling=_spelling(), doc_id=col("doc_id"), text=col("text")
    )
    candidates = materialize(
        lookup(texts, variants.filter(col("rows") > 1), ["spelling"])
        .groupBy(*variants.columns, "text")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumn("text", normalised_text())
    )
    representatives = candidates.filter(col("first_id").eqNullSafe(col("keep_id")))
    collisions = anti_join(
        candidates, representatives.select(*_FINGERPRINT_COLUMNS, "text")
    ).select("spelling")
    verified = materialize(flag_present(variants, collisions, "differ"))
    release(candidates)
    return verified


def _assign_duplicate_groups(
    docs: DataFrame, fan_in: int, run_entries: int
) -> DataFrame:
    """Add each row's duplicate group as working columns.

    A row that fails the bytewise comparison forms its own group.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    # Materialize so that a task retry cannot assign rows to different ranks.
    leaves = materialize(_build_leaves(docs))
    variants = leaves.select("spelling", *_FINGERPRINT_COLUMNS).distinct()
    variants = materialize(
        lookup(variants, _tree_merge(leaves, fan_in, run_entries), _FINGERPRINT_COLUMNS)
    )
    groups = _verify_duplicates(docs, variants)
    release(leaves, variants)

    working_df = add_working_columns(docs, doc_id=col("doc_id"), spelling=_spelling())
    keep_id = when(col("differ"), col("doc_id")).otherwise(col("keep_id"))
    return lookup(working_df, groups, ["spelling"]).withColumns(
        {
            "keep_id": keep_id,
            "rows": when(col("differ"), 1).otherwise(col("rows")),
            "kept": col("doc_id").eqNullSafe(keep_id),
        }
    )


def mark_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, run_entries: int = 4096
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are compared after ``normalised_text``; null and empty texts form one group.
    ``keep_id`` is the group's minimum id, and is null only if all its ids are null. ``group_size``
    counts rows, and all rows that tie for ``keep_id`` are marked as kept. See ``documents`` for
    the handling of extra columns and empty tables.
    """
    return restore_columns(
        _assign_duplicate_groups(docs, fan_in, run_entries),
        docs,
        keep_id="keep_id",
        group_size="rows",
        kept="kept",
        text_sha256=lower(F.hex("digest")),
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, run_entries: int = 4096
) -> DataFrame:
    """Keep exactly one row per ``mark_exact_duplicates`` group, even when ids tie."""
    kept = _assign_duplicate_groups(docs, fan_in, run_entries).filter("kept")
    return deduplicate_by_key(kept, docs, "digest", col("rows") > 1)
