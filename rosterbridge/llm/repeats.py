"""Exact substring deduplication: remove byte strings seen earlier in the corpus.

Suffix arrays are built per shard (see ``suffixes``), and Spark partitions the text so that equal
windows always land in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams. Equal windows have equal
   anchors, so a window whose anchor occurs once in the corpus is unique and needs no sorting.
2. Every other anchor is assigned an *owner*: one document segment that contains it. The owner is
   stable along duplicated text, so windows are shuffled to their owner's shard as whole passages.
3. Identical passages are deduplicated before sharding, so heavily copied text causes no skew. An
   owner that is still too large, as with boilerplate, is split by repartitioning its passages
   with the hash of the whole window as the anchor.

Hashes are only used for partitioning. Removal is based on exact byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from rosterbridge.functions.columns import evaluate_once, fill_null
from rosterbridge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    run_start_mask,
    rolling_hashes,
    sliding_extrema,
)
from rosterbridge.llm.documents import (
    DOCUMENT_KEY,
    total_span_length,
    document_key,
    merge_spans,
    restore_columns,
    select_aliased,
    add_working_columns,
    spans_or_empty,
    text_or_empty,
)
from rosterbridge.llm.suffixes.shard import find_repeats_in_shard
from rosterbridge.llm.suffixes.tapes import PageStore
from rosterbridge.llm.workers import (
    apply_arrow_udf,
    map_partitions,
    map_slices,
    iter_slices,
)
from rosterbridge.operators.joins import anti_join, lookup, semi_join
from rosterbridge.sinks.scratch import materialize, release, create_scratch_folder

SHARD_BYTES = 2 << 20
MEMORY_BYTES = 128 << 20

_POSITION_KEY = (*DOCUMENT_KEY, "offset")
# Windows per piece (the unit a task hashes at once) and per segment (the unit that owns anchors).
_PIECE_WINDOWS = 1 << 18
_SEGMENT_BITS = 11
_SLICE_BYTES = 1 << 17


def _split_into_pieces(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping ``(*_POSITION_KEY, data)`` pieces holding each window once."""

    def split_text(data: Column) -> Column:
        offsets = sequence(lit(0), length(data) - window, lit(_PIECE_WINDOWS))
        return transform(
            offsets,
            lambda offset: struct(
                offset.cast("long").alias("offset"),
                substring(data, offset + 1, _PIECE_WINDOWS + window - 1).alias("data"),
            ),
        )

    texts = select_aliased(docs, **document_key(), whole=text_or_empty().cast("binary"))
    texts = texts.filter(length("whole") >= window)
    return texts.select(*DOCUMENT_KEY, inline(evaluate_once(col("whole"), split_text)))


def _find_anchor_runs(window: int, gram: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Find runs of consecutive windows with the same anchor, split at segment boundaries.

    ``recurs`` is set if the anchor n-gram slides out of the window but another occurrence keeps
    the run going. Otherwise each window has the anchor at a different offset, so all are distinct.
    """
    data, bounds = flatten_bytes(pieces["data"])
    gram_hashes = rolling_hashes(data, gram)
    anchors = sliding_extrema(np.minimum, gram_hashes, window - gram + 1)
    ends = bounds[1:] - window + 1
    is_run_start = run_start_mask(anchors)
    for start, end in zip(bounds[:-1].tolist(), ends.tolist()):
        is_run_start[start : end : 1 << _SEGMENT_BITS] = True
    is_run_start[ends[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    repeats = np.flatnonzero(
        (gram_hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
    )
    recurs = np.zeros(len(starts), bool)
    recurs[np.searchsorted(starts, repeats, side="right") - 1] = True

    piece_indices = np.searchsorted(bounds, starts, side="right") - 1
    runs = {
        **{name: pieces[name].take(piece_indices) for name in _POSITION_KEY},
        "start": (starts - bounds[piece_indices]).astype(np.int32),
        "windows": np.diff(starts, append=len(anchors)).astype(np.int32),
        "anchor": anchors[starts],
        "recurs": recurs,
    }
    return pa.record_batch(runs).filter(starts < ends[piece_indices])


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge a piece's sorted runs where they are adjacent and share an owner and a segment."""

    def is_boundary(left: Column, right: Column) -> Column:
        is_adjacent = (left.end == right.start) & (
            right.start % (1 << _SEGMENT_BITS) != 0
        )
        return ~fill_null(is_adjacent & (left.owner == right.owner), False)

    return zip_with(
        F.filter(runs, lambda run, index: is_boundary(get(runs, index - 1), run)),
        F.filter(runs, lambda run, index: is_boundary(run, get(runs, index + 1))),
        lambda first, last: first.withField("end", last.end),
    )


def _extract_candidate_passages(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Materialize the passages whose anchors repeat, as ``(owner, *_POSITION_KEY, data)``."""
    runs = map_slices(
        pieces.select(*_POSITION_KEY, "data"),
        partial(_find_anchor_runs, window, gram),
        "doc long, variant long, offset long, start int, windows int, anchor long, recurs boolean",
        _SLICE_BYTES,
    )
    segment = shiftright("start", _SEGMENT_BITS)
    # The piece hash fills the high bits, so one copy owns every anchor that a set of copies shares.
    owner_id = shiftleft(xxhash64(*_POSITION_KEY), 8).bitwiseOR(segment.cast("long"))
    owners = (
        runs.groupBy("anchor")
        .agg(
            F.min(owner_id).alias("owner"),
            F.sum(1 + col("recurs").cast("int")).alias("places"),
        )
        .filter(col("places") > 1)
    )
    run = struct("start", (col("start") + col("windows")).alias("end"), "owner")
    spans = evaluate_once(sort_array(collect_set(run)), _merge_adjacent_runs).alias(
        "spans"
    )
    piece_spans = materialize(
        lookup(runs, owners, ["anchor"]).groupBy(*_POSITION_KEY).agg(spans)
    )

    def to_passage(data: Column, span: Column) -> Column:
        content = substring(data, span.start + 1, span.end - span.start + window - 1)
        return struct(span.owner, col("offset") + span.start, content)

    slices = evaluate_once(
        col("data"), lambda data: transform("spans", partial(to_passage, data))
    )
    passages = lookup(pieces.select(*_POSITION_KEY, "data"), piece_spans, _POSITION_KEY)
    passages = passages.select(
        *DOCUMENT_KEY, inline(slices).alias("owner", "offset", "data")
    )
    passages = materialize(passages)
    release(piece_spans)
    return passages


def _deduplicate_passages(
    passages: DataFrame, materialized: list[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each passage and the spans of all later duplicates.

    The tables backing both results are appended to ``materialized`` for the caller to release.
    """
    position = struct(*_POSITION_KEY)
    deduped = passages.groupBy("owner", "data").agg(
        F.min(position).alias("first"), count("*")
    )
    deduped = materialize(deduped.toDF("owner", "data", "first", "copies"))
    duplicates = lookup(passages, deduped.filter(col("copies") > 1), ["owner", "data"])
    spans = duplicates.filter(position > col("first")).select(
        *DOCUMENT_KEY,
        col("offset").alias("start"),
        (col("offset") + length("data")).alias("end"),
    )
    materialized += [passages, deduped]
    return deduped.select("owner", "first.*", "data"), spans


def _sort_shards(
    window: int, folder: str, memory_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, min(_SLICE_BYTES, memory_bytes // 16)):
            shard_starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy()))
            yield from (
                batch[start:end] for start, end in pairwise([*shard_starts, len(batch)])
            )

    for _, passages in groupby(split_by_shard(), lambda batch: batch["shard"][0]):
        with closing(PageStore(folder, memory_bytes)) as store:
            yield from find_repeats_in_shard(passages, window, store)


def _shard_passages(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Repartition passages by owner, deduplicate, and sort partitions by ``shard`` and position."""
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (total_bytes,) = passages.agg(F.sum(length("data"))).first()
    shards_per_partition = math.ceil((total_bytes or 1) / shard_bytes / num_partitions)
    return (
        passages.repartition(num_partitions, "owner")
        .dropDuplicates(["owner", *_POSITION_KEY])
        .withColumn("shard", pmod(xxhash64("owner"), lit(shards_per_partition)))
        .sortWithinPartitions("shard", *_POSITION_KEY)
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return ``(*DOCUMENT_KEY, spans)``: the maximal byte ranges ``remove_repeats`` removes."""
    if window < 1:
        raise ValueError("A window needs at least one byte")
    materialized = []
    candidates = _extract_candidate_passages(
        _split_into_pieces(docs, window), window, gram=math.ceil(window / 3)
    )
    passages, duplicate_spans = _deduplicate_passages(candidates, materialized)
    sizes = passages.groupBy("owner").agg(F.sum(length("data")).alias("bytes"))
    skewed_owners = materialize(
        sizes.filter(col("bytes") > shard_bytes // 8).select("owner")
    )
    if not skewed_owners.isEmpty():
        reassigned = _extract_candidate_passages(
            semi_join(passages, skewed_owners), window, gram=window
        )
        remaining, extra_duplicate_spans = _deduplicate_passages(
            reassigned, materialized
        )
        passages = anti_join(passages, skewed_owners).unionByName(remaining)
        duplicate_spans = duplicate_spans.unionByName(extra_duplicate_spans)

    spill_folder = create_scratch_folder(docs.sparkSession)
    spans = map_partitions(
        _shard_passages(passages, shard_bytes),
        partial(_sort_shards, window, spill_folder.qualified, memory_bytes),
        "doc long, variant long, start long, end long",
    )
    spans = materialize(merge_spans(spans.unionByName(duplicate_spans), DOCUMENT_KEY))
    release(skewed_owners, *materialized)
    spill_folder.remove()
    return spans


def _remove_spans(docs: pa.StructArray) -> pa.BinaryArray:
    data, bounds = flatten_bytes(docs.field("data"))
    spans = docs.field("spans").flatten()
    counts = docs.field("spans").value_lengths().to_numpy()
    starts = spans.field("start").to_numpy()
    ends = spans.field("end").to_numpy()
    edges = np.stack([starts, ends], axis=1) + np.repeat(bounds[:-1], counts)[:, None]
    lengths = np.diff(edges.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return to_binary_array(
        bounds - lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)],
        data[keep_mask],
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Remove repeated substrings from each document, keeping every row.

    The text column is replaced by ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it lies in a ``window``-byte substring that also starts
    earlier, in a previous document or in the same one. Windows may overlap, never cross documents,
    and are matched against the original input. Removal may split a multi-byte character, so the
    output is binary. Nothing is removed from a text that is null, empty or shorter than the
    window, and a row listed twice does not count as a repeat of itself. See ``documents`` for the
    handling of null ids, ties, extra columns and empty tables.

    A task sorts about ``shard_bytes`` at a time and spills anything over ``memory_bytes`` to the
    shared folder. Neither setting affects the result.
    """
    spans = find_repeated_spans(docs, window, shard_bytes, memory_bytes)
    keyed_docs = add_working_columns(
        docs, **document_key(), data=text_or_empty().cast("binary")
    )
    return restore_columns(
        lookup(keyed_docs, spans, DOCUMENT_KEY, "left").withColumn(
            "spans", spans_or_empty()
        ),
        docs,
        text=None,
        n_bytes=length("data").cast("long"),
        n_removed=total_span_length(col("spans")),
        removed_spans="spans",
        kept_bytes=apply_arrow_udf(
            docs.sparkSession, struct("data", "spans"), _remove_spans, "binary"
        ),
    )
