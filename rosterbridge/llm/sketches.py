"""Shingle sets, bottom-k sketches, and near-duplicate detection in a bounded group of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from rosterbridge.llm.arrays import (
    LOWERCASE_TABLE,
    EncodedWords,
    lengths_to_offsets,
    run_start_mask,
    rolling_hashes,
)

_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Sketches:
    """Bottom-k sketches: each text's shingle set size and a sorted row of its smallest hashes."""

    n_shingles: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray], size: int) -> Sketches:
        values = np.full((len(sets), size), _EMPTY_SLOT)
        for row, hashes in zip(values, sets):
            row[: len(hashes)] = hashes[:size]
        return cls(np.fromiter(map(len, sets), np.int64), values)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.minimum(self.n_shingles, self.values.shape[1])

    @cached_property
    def in_use(self) -> np.ndarray:
        return np.arange(self.values.shape[1]) < self.lengths[:, None]

    def unshared(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the unshared hashes in the union sketch of text ``index`` and each candidate.

        That sketch is a uniform sample of the union, so the shared fraction estimates the Jaccard
        similarity.
        """
        size = self.values.shape[1]
        hashes = self.values[index, : self.lengths[index]]
        other_hashes = self.values[candidates]
        n_smaller = np.searchsorted(hashes, other_hashes)
        shared = (hashes.take(n_smaller, mode="clip") == other_hashes) & self.in_use[
            candidates
        ]
        rank_in_union = np.arange(size) + n_smaller - (shared.cumsum(axis=1) - shared)
        union_size = np.minimum(
            size, len(hashes) + self.lengths[candidates] - shared.sum(axis=1)
        )
        return union_size - (shared & (rank_in_union < size)).sum(axis=1)


def _count_shared_values(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count each set's values that occur in another set, an upper bound on its intersections."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return np.diff(
        lengths_to_offsets(counts[inverse] > 1)[
            lengths_to_offsets(list(map(len, sets)))
        ]
    )


@dataclass(frozen=True)
class Similarity:
    """Settings and matching logic for near-duplicate detection.

    Each text is split on ASCII whitespace, lowercased (A to Z only) and reduced to its distinct
    shingles of ``shingle_words`` words; a shorter text is a single shingle. Two texts match if
    their Jaccard similarity is at least ``min_percent`` percent. The sketch filter's false
    negative rate is at most ``miss_chance`` at that threshold, and lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-8

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.sketch_size) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")
        if self._most_unshared >= self.sketch_size:
            raise ValueError(
                f"The sketch is too small for this threshold and chance: {self}"
            )

    @cached_property
    def _most_unshared(self) -> int:
        """The binomial upper bound on unshared hashes in the union sketch of a matching pair."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        tail = 0.0
        for count in range(size, 0, -1):
            tail += (
                math.comb(size, count)
                * (1 - threshold) ** count
                * threshold ** (size - count)
            )
            if tail > self.miss_chance:
                return count
        return 0

    def slack(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the maximum unshared hashes a match allows. The bound is exact for small sets."""
        max_difference = n_shingles * (100 - self.min_percent) // self.min_percent
        return np.minimum(max_difference, self._most_unshared)

    def _hash_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = EncodedWords.of(texts, LOWERCASE_TABLE)
        width = self.shingle_words
        word_hashes = words.hashes()
        shingle_hashes = rolling_hashes(word_hashes, width)

        def build_hash_set(start: int, end: int) -> np.ndarray:
            if end - start < width:
                return rolling_hashes(word_hashes[start:end], max(1, end - start))
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            return sorted_hashes[run_start_mask(sorted_hashes)]

        return list(starmap(build_hash_set, pairwise(words.bounds.tolist())))

    def sketches(self, texts: pa.Array) -> Sketches:
        return Sketches.of(self._hash_sets(texts), self.sketch_size)

    def shingle_set(self, text: str) -> set[bytes]:
        words = text.encode().lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        n_shared = len(left & right)
        return (
            100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared) > 0
        )

    def spanning_links(
        self, texts: pa.Array, components: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs forming a spanning forest of the matches between different sides.

        Texts already in the same component are not compared, so there are fewer edges than texts.
        Pairs with too many unique shingles to match are also skipped. Each edge passes the sketch
        filter and is then verified on the exact shingle bytes.
        """
        sets = self._hash_sets(texts)
        components = components.copy()
        sketches = Sketches.of(sets, self.sketch_size)
        shared_counts = _count_shared_values(sets)
        sizes = sketches.n_shingles
        max_unshared = self.slack(sketches.n_shingles)
        get_shingles = cache(lambda i: self.shingle_set(texts[i].as_py()))
        for index in range(1, len(texts)):
            eligible = (components[:index] != components[index]) & (
                sides[:index] != sides[index]
            )
            bound = np.minimum(shared_counts[:index], shared_counts[index])
            eligible &= 100 * bound >= self.min_percent * (
                sizes[:index] + sizes[index] - bound
            )
            candidates = np.flatnonzero(eligible)
            if not len(candidates):
                continue
            unshared = sketches.unshared(index, candidates)
            passes_filter = unshared <= np.minimum(
                max_unshared[candidates], max_unshared[index]
            )
            for other in candidates[passes_filter][
                np.argsort(unshared[passes_filter])
            ].tolist():
                is_disconnected = components[other] != components[index]
                if is_disconnected and self.links(
                    get_shingles(index), get_shingles(other)
                ):
                    components[components == components[index]] = components[other]
                    yield other, index
