"""Vectorised utilities for ragged arrays, word splitting, rolling hashes and sliding windows."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The 64-bit golden ratio: an odd multiplier whose bits are well mixed.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [
            None,
            pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ],
    ).cast(pa.binary())


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and each string's byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words in text order, where ``codes`` are indices into ``distinct``."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes | None = None
    ) -> EncodedWords:
        """Split on ASCII whitespace after mapping each byte through ``translation_table``."""
        if translation_table:
            data, offsets = flatten_bytes(texts)
            data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
            texts = to_binary_array(offsets, data).view(pa.string())
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.dictionary_encode()
        codes = encoded.indices.to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            codes,
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    def spellings(self) -> np.ndarray:
        """Return the distinct words as ``bytes`` objects."""
        return self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        distinct_hashes = map(xxhash.xxh3_64_intdigest, self.spellings())
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash of each window of ``width`` consecutive unsigned values.

    Uses a polynomial hash modulo 2**64, computed by window doubling, with a final bit-mixing step.
    """
    if len(values) < width:
        return np.empty(0, np.int64)
    hashes = values.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * np.uint64(
            pow(_HASH_MULTIPLIER, current_width, 1 << 64)
        )
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= np.uint64(_HASH_MULTIPLIER)
            hashes += values[current_width:]
            current_width += 1
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes.view(np.int64)


def sliding_extrema(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` over each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
