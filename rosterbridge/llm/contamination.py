"""Detect benchmark contamination in a corpus using winnowing.

The minimum of every ``w`` consecutive word k-gram hashes is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). A document and a benchmark item that share a window of
``w + k - 1`` words also share that window's fingerprint, so there are no false negatives.

Document fingerprints are prefiltered with a bounded-size bit filter and emitted with their context
words. They are joined with the benchmark fingerprints, and each match is extended in both
directions over its context to the windows that selected it. Matching therefore never shuffles
full texts, and the benchmark can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
)

from rosterbridge.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    rolling_hashes,
    sliding_extrema,
)
from rosterbridge.llm.documents import (
    total_span_length,
    digest_of,
    merge_spans,
    restore_columns,
    select_aliased,
    add_working_columns,
    spans_or_empty,
    text_or_empty,
)
from rosterbridge.llm.workers import map_slices
from rosterbridge.operators.joins import anti_join, lookup, semi_join
from rosterbridge.sinks.scratch import materialize

# 16 MB. Saturating the filter is safe: it only lets more fingerprints through to the join.
MAX_FILTER_BITS = 1 << 27
_BITS_PER_FINGERPRINT = 4096

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def _extract_word_lists(
    words: EncodedWords, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets(lengths),
        words.distinct.take(words.codes[concat_ranges(starts, lengths)]),
    )


def _extract_item_windows(
    window: int, gram: int, items: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each window's words, its fingerprint and the fingerprint's word offset (``lead``)."""
    words = EncodedWords.of(items["text"], _WORD_BYTES)
    hashes = words.hashes()
    chunks = [np.empty((5, 0), np.int64)]
    for item_idx, (item_start, item_end) in enumerate(pairwise(words.bounds.tolist())):
        if length := min(window, item_end - item_start):
            gram_hashes = rolling_hashes(hashes[item_start:item_end], min(gram, length))
            gram_offsets = sliding_window_view(
                gram_hashes, length - min(gram, length) + 1
            ).argmin(axis=1)
            starts = np.arange(len(gram_offsets))
            columns = (
                item_idx,
                item_start + starts,
                length,
                gram_hashes[starts + gram_offsets],
                gram_offsets,
            )
            chunks.append(np.stack(np.broadcast_arrays(*columns)))
    item_indices, starts, lengths, fingerprints, gram_offsets = np.concatenate(
        chunks, axis=1
    )
    return pa.record_batch(
        {
            "item_id": items["item_id"].take(item_indices),
            "fingerprint": fingerprints,
            "lead": gram_offsets.astype(np.int32),
            "words": _extract_word_lists(words, starts, lengths),
        }
    )


def winnow(gram_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of some window of ``width`` hashes."""
    if len(gram_hashes) < width:
        return np.empty(0, np.int64)
    minima = np.pad(
        sliding_extrema(np.minimum, gram_hashes, width), width - 1, mode="edge"
    )
    return np.flatnonzero(sliding_extrema(np.maximum, minima, width) == gram_hashes)


def _extract_probes(
    window: int, widths: Mapping[int, int], bit_filter: Broadcast, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each text's word count and its fingerprints that pass the filter, with context."""
    words = EncodedWords.of(docs["text"], _WORD_BYTES)
    bits = bit_filter.value
    hashes = words.hashes()
    candidates = [np.empty((2, 0), np.int64)]
    for gram, width in widths.items():
        gram_hashes = rolling_hashes(hashes, gram)
        positions = winnow(gram_hashes, width)
        slots = gram_hashes[positions] & (64 * len(bits) - 1)
        positions = positions[(bits[slots >> 6] >> (slots & 63)) & 1 == 1]
        candidates.append(np.stack([positions, gram_hashes[positions]]))
    candidates = np.concatenate(candidates, axis=1)
    positions, fingerprints = candidates[:, np.argsort(candidates[0])]

    doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    starts = np.maximum(words.bounds[doc_indices], positions - window + 1)
    ends = np.minimum(words.bounds[doc_indices + 1], positions + window)
    probes = {
        "fingerprint": fingerprints,
        "place": positions - words.bounds[doc_indices],
        "before": (positions - starts).astype(np.int32),
        "context": _extract_word_lists(words, starts, ends - starts),
    }
    probes = pa.record_batch(probes).to_struct_array()
    return pa.record_batch(
        {
            "digest": docs["digest"],
            "n_words": np.diff(words.bounds),
            "probes": to_list_array(np.searchsorted(positions, words.bounds), probes),
        }
    )


def _build_bit_filter(
    windows: DataFrame, n_fingerprints: int, max_bits: int
) -> np.ndarray:
    """Build a bitmap with each fingerprint's bit set, as a power-of-two number of 64-bit words."""
    n_bits = 1 << max(
        6, int(math.log2(min(max_bits, _BITS_PER_FINGERPRINT * n_fingerprints + 1)))
    )
    slots = windows.select(pmod("fingerprint", lit(n_bits)).alias("slot"))
    bitmasks = slots.groupBy(shiftright("slot", 6).alias("word"))
    bitmasks = bitmasks.agg(
        expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    ).toArrow()
    bits = np.zeros(n_bits // 64, np.int64)
    bits[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bits


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, max_filter_bits: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(digest, start, end, words)`` matches, word counts and benchmark windows."""
    if not 0 < gram <= window:
        raise ValueError(
            "A gram needs at least one word, and at most those of a window"
        )
    items = select_aliased(
        benchmark, item_id=col("item_id").cast("string"), text=text_or_empty()
    )
    schema = "item_id string, fingerprint long, lead int, words array<string>"
    windows = materialize(
        map_slices(items, partial(_extract_item_windows, window, gram), schema)
    )
    window_stats = approx_count_distinct("fingerprint"), collect_set(size("words"))
    n_fingerprints, lengths = windows.agg(*window_stats).first()
    # A narrow window selects every fingerprint that a wider one does, so the narrowest suffices.
    widths = {
        min(gram, length): max(1, length - gram + 1)
        for length in sorted(lengths, reverse=True)
    }
    bits = _build_bit_filter(windows, n_fingerprints, max_filter_bits)

    doc_probes = map_slices(
        select_aliased(docs, digest=digest_of(text_or_empty()), text=text_or_empty()),
        partial(
            _extract_probes,
            window,
            widths,
            docs.sparkSession.sparkContext.broadcast(bits),
        ),
        "digest binary, n_words long, probes array<struct<"
        "fingerprint long, place long, before int, context array<string>>>",
    )
    doc_probes = materialize(doc_probes)
    probes = doc_probes.select("digest", inline("probes"))
    # Limit join fan-out: windows that share a fingerprint have few distinct (lead, length) pairs.
    alignments = windows.select(
        "fingerprint", "lead", size("words").alias("length")
    ).distinct()
    hits = lookup(probes, alignments, ["fingerprint"]).filter(
        col("before") >= col("lead")
    )
    start = col("place") - col("lead")
    context_offset = greatest(col("before") - col("lead"), lit(0))
    candidates = hits.withColumn(
        "words", F.slice("context", context_offset + 1, col("length"))
    ).select(
        "digest", start.alias("start"), (start + size("words")).alias("end"), "words"
    )
    occurrences = semi_join(candidates, windows.select("words"))
    return occurrences, doc_probes.select("digest", "n_words").distinct(), windows


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to each row.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A window is
    any ``window`` consecutive words of a ``benchmark`` text; a shorter text forms one window, and
    a text that is null or has no words forms none. A document word is a hit if it falls within an
    occurrence of a window. ``hit_spans`` holds the maximal runs of hits as 0-based word ranges, and
    ``item_ids`` the matching items as sorted strings. ``benchmark`` rows that share an ``item_id``
    form one item; rows with a null id produce hits but are not listed. See ``documents`` for how
    null texts, duplicate rows, extra columns and empty tables are handled. Neither ``gram`` nor
    ``max_filter_bits`` affects the result.
    """
    occurrences, word_counts, windows = _find_occurrences(
        docs, benchmark, window, gram, max_filter_bits
    )
    occurrences = materialize(occurrences.distinct())
    window_items = windows.select("words", "item_id").distinct()
    items = lookup(
        occurrences.select("digest", "words").distinct(), window_items, ["words"]
    )
    items = items.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    matches = merge_spans(occurrences, ["digest"]).join(items, "digest")

    working_df = add_working_columns(docs, digest=digest_of(text_or_empty()))
    return restore_columns(
        lookup(working_df, word_counts.join(matches, "digest", "left"), ["digest"]),
        docs,
        n_words="n_words",
        n_hit=total_span_length(spans_or_empty()),
        hit_spans=spans_or_empty(),
        item_ids=coalesce("item_ids", array().cast("array<string>")),
        contaminated=isnotnull("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag as contaminated."""
    occurrences, _, _ = _find_occurrences(
        docs, benchmark, window, gram, max_filter_bits
    )
    # Materialize first so Spark knows the size and can avoid shuffling the texts if it is small.
    contaminated_digests = materialize(occurrences.select("digest").distinct())
    return restore_columns(
        anti_join(
            add_working_columns(docs, digest=digest_of(text_or_empty())),
            contaminated_digests,
        ),
        docs,
    )
