"""Corpus-wide deduplication of line sequences using content-defined chunking.

A rolling hash is computed over each text's line hashes, and the text is split wherever that hash
is a strict local minimum. A boundary depends only on nearby lines, so a shared passage yields the
same chunks at any position. Chunk hashes identify candidates, which are then compared bytewise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterbridge.functions.columns import evaluate_once, fill_null
from rosterbridge.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    restore_columns,
    select_aliased,
    add_working_columns,
    text_or_empty,
)
from rosterbridge.operators.joins import lookup, semi_join
from rosterbridge.sinks.scratch import materialize, release


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (buzhash) of the last ``window`` lines at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = fill_null(get(line_hashes, index - lag), 0)
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, index: Column) -> Column:
        lagged_hashes = (rotate_lagged_hash(index, lag) for lag in range(1, window))
        return reduce(lambda acc, x: acc.bitwiseXOR(x), lagged_hashes, line_hash)

    return transform(line_hashes, hash_window)


def _chunk_ends(rolling_hashes: Column, min_lines: int) -> Column:
    """Return each chunk's exclusive end line. Strict minima are at least ``min_lines`` apart."""
    n_lines = size(rolling_hashes)

    def is_chunk_end(end: Column) -> Column:
        is_boundary = end.between(min_lines, n_lines - min_lines)
        for distance in range(1, min_lines):
            neighbours = get(rolling_hashes, end - 1 - distance), get(
                rolling_hashes, end - 1 + distance
            )
            is_boundary &= get(rolling_hashes, end - 1) < least(*neighbours)
        return is_boundary | (end == n_lines)

    return F.filter(sequence(lit(1), n_lines), is_chunk_end)


def _build_chunk(lines: Column, start: Column, end: Column) -> Column:
    content = array_join(F.slice(lines, start + 1, end - start), "\n")
    return struct(start.alias("start"), end.alias("end"), content.alias("content"))


def line_chunks(min_lines: int = 2, window: int = 2) -> Column:
    """Split ``text`` into ``(start, end, content)`` chunks with zero-based line numbers.

    Lines end at line feeds. Chunks have at least ``min_lines`` lines, unless the text has fewer,
    and ``2 * min_lines - 1`` on average.
    """

    def build_chunks(lines: Column) -> Column:
        line_hashes = transform(lines, lambda line: xxhash64(line))
        rolling_hashes = evaluate_once(
            line_hashes, lambda hashes: _rolling_hashes(hashes, window)
        )
        return evaluate_once(
            evaluate_once(
                rolling_hashes, lambda hashes: _chunk_ends(hashes, min_lines)
            ),
            lambda ends: transform(
                ends,
                lambda end, index: _build_chunk(
                    lines, fill_null(get(ends, index - 1), 0), end
                ),
            ),
        )

    return evaluate_once(_split_lines(), build_chunks)


def find_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Return ``(*DOCUMENT_KEY, start, end, content)`` for exact duplicates of earlier chunks."""
    texts = select_aliased(docs, **document_key(), text=col("text"))
    hashed = materialize(
        texts.select(*DOCUMENT_KEY, inline(line_chunks(min_lines, window)))
        .filter((col("end") - col("start") >= min_lines) & col("content").rlike(r"\S"))
        .select(*DOCUMENT_KEY, "start", "end", xxhash64("content").alias("hash"))
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = semi_join(hashed, duplicate_hashes).groupBy(*DOCUMENT_KEY)
    candidates = candidates.agg(collect_set(struct("start", "end")).alias("suspects"))
    with_content = evaluate_once(
        _split_lines(),
        lambda lines: transform(
            "suspects", lambda span: _build_chunk(lines, span.start, span.end)
        ),
    )
    chunks = lookup(texts, candidates, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, inline(with_content)
    )
    chunks = materialize(chunks)
    release(hashed)

    position = struct(*DOCUMENT_KEY, "start")
    first_occurrences = chunks.groupBy("content").agg(F.min(position).alias("first"))
    return (
        lookup(chunks, first_occurrences, ["content"])
        .filter(position > col("first"))
        .select(chunks.columns)
    )


def _strip_repeated_chunks(docs: DataFrame, min_lines: int, window: int) -> DataFrame:
    line_indices = sequence("start", col("end") - 1)
    removals = find_repeated_chunks(docs, min_lines, window).groupBy(*DOCUMENT_KEY)
    removals = removals.agg(sort_array(collect_set(line_indices)).alias("chunks"))

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(lines) - 1), flatten("chunks")
        )
        return array_join(
            transform(kept_indices, lambda index: get(lines, index)), "\n"
        )

    working_df = add_working_columns(docs, **document_key(), text=col("text"))
    text = when(isnull("chunks"), col("text")).otherwise(
        evaluate_once(_split_lines(), join_remaining_lines)
    )
    return lookup(working_df, removals, DOCUMENT_KEY, "left").withColumn("text", text)


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove repeated chunks from ``text`` and add ``removed_lines`` and ``n_removed_chunks``.

    All rows are returned. A chunk's first occurrence, ordered by document and then line, is kept,
    as are whitespace-only chunks and texts with fewer than ``min_lines`` lines. Null and empty
    texts are unchanged. A text becomes empty if all its chunks are removed. Duplicate rows do not
    count as repeats of each other. See ``documents`` for the handling of null ids, ties, extra
    columns and empty tables.
    """
    chunks = coalesce("chunks", array().cast("array<array<int>>"))
    return restore_columns(
        _strip_repeated_chunks(docs, min_lines, window),
        docs,
        text="text",
        n_removed_chunks=size(chunks).cast("long"),
        removed_lines=flatten(chunks),
    )


def drop_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Clean ``text`` as in ``remove_repeated_chunks`` and drop rows that become blank."""
    working_df = _strip_repeated_chunks(docs, min_lines, window)
    return restore_columns(
        working_df.filter(isnull("chunks") | col("text").rlike(r"\S")),
        docs,
        text="text",
    )
