"""Replace strings with their dense ranks, using an external merge sort of the distinct values."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterbridge.llm.arrays import to_binary_array, flatten_bytes
from rosterbridge.llm.suffixes.tapes import PageStore, Tape


class _SortedRun:
    """A batch encoded as a sorted dictionary of distinct strings and indices into it."""

    def __init__(self, store: PageStore, strings: pa.BinaryArray) -> None:
        encoded = strings.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        indices = np.empty(len(order), np.int32)
        indices[order] = np.arange(len(order))
        indices = indices[encoded.indices.to_numpy()]
        counts = np.bincount(indices)
        size = max(16, store.block_items // 16)

        self._store = store
        self._places = store.put(indices)
        self._pages = []
        for start in range(0, len(order), size):
            page = (
                *flatten_bytes(encoded.dictionary.take(order[start:][:size])),
                counts[start:][:size],
            )
            self._pages.append([store.put(part.copy()) for part in page])
        self.given: list[int] = []
        self._ranks = Tape(store, size)

    def entries(self, run_id: int) -> Iterator[tuple[bytes, int, int]]:
        """Yield ``(string, run_id, count)``. The caller must append each rank to ``given``."""
        for pages in self._pages:
            data, bounds, counts = map(self._store.pop, pages)
            strings = to_binary_array(bounds, data).to_numpy(zero_copy_only=False)
            yield from zip(strings, repeat(run_id), counts.tolist())
            self._ranks.append(np.array(self.given))
            self.given.clear()

    def ranked(self) -> np.ndarray:
        return np.concatenate(list(self._ranks.drain()))[self._store.pop(self._places)]


def ranked(
    store: PageStore, batches: Iterable[pa.BinaryArray], band_items: int
) -> tuple[Tape, np.ndarray]:
    """Return dense ranks, and splitters with fewer than ``band_items`` strings between them."""
    runs = [_SortedRun(store, strings) for strings in batches if len(strings)]
    splitters = []
    rank = -1
    previous = None
    band_size = 0
    for string, run_id, count in heapq.merge(
        *(run.entries(i) for i, run in enumerate(runs))
    ):
        if string != previous:
            rank, previous = rank + 1, string
        runs[run_id].given.append(rank)
        band_size += count
        if band_size >= band_items:
            splitters.append(rank)
            band_size = 0
    return Tape(store).extend(run.ranked() for run in runs), np.array(
        splitters, np.int64
    )
