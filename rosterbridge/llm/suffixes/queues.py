"""Disk-backed monotone priority queues, whose keys are consumed in a single ordered pass.

Keys are range-partitioned into bands (buckets), each a tape in insertion order. A band holds
either a single key, so it needs no sorting, or few enough items to be sorted in memory.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np

from rosterbridge.llm.arrays import run_start_mask
from rosterbridge.llm.suffixes.tapes import PageStore, Tape

# Row indices in a block of suffix tuples. LCP is the common prefix length with the previous tuple.
SYMBOL, POSITION, LCP = range(3)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable order of non-negative keys. NumPy uses radix sort if they fit 16 bits."""
    return np.argsort(_downcast(keys), kind="stable")


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:end]``, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    downcast_values = _downcast(values)
    table = np.empty((levels.max(initial=0) + 1, len(values)), downcast_values.dtype)
    table[0] = downcast_values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    minima = np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )
    return minima.astype(values.dtype)


def minima_since_last(
    values: np.ndarray, indices: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """For runs of increasing indices, return the minimum value in ``(previous index, index]``.

    This gives the LCPs of a subsequence of sorted strings. Where ``is_start`` marks the start of a
    run, the range begins at index 0.
    """
    starts = np.empty_like(indices)
    starts[1:] = indices[:-1] + 1
    starts[is_start] = 0
    return range_minima(values, starts, indices + 1)


class BandQueue:
    """A bucket queue of records, one per column, keyed by row 0.

    ``bounds[b]`` is the exclusive upper bound of band ``b``.
    """

    def __init__(self, store: PageStore, bounds: np.ndarray) -> None:
        self._band_of = partial(np.searchsorted, bounds, side="right")
        if (max_bound := bounds.max(initial=0)) < 4 * store.block_items:
            self._band_of = partial(
                self._band_of(np.arange(max_bound + 1)).take, mode="clip"
            )
        # Limit the combined size of all bands' open pages to a fixed number of blocks.
        page_items = max(
            1, min(store.block_items, 32 * store.block_items // (len(bounds) + 1))
        )
        self.bands = [Tape(store, page_items) for _ in range(len(bounds) + 1)]

    def _by_band(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the keys by band, and the sorted bands."""
        bands = self._band_of(keys)
        order = stable_argsort(bands)
        return order, bands[order]

    def _deal(self, records: np.ndarray, bands: np.ndarray) -> None:
        starts = np.flatnonzero(run_start_mask(bands)).tolist()
        for band, (start, end) in zip(
            bands[starts].tolist(), pairwise([*starts, len(bands)])
        ):
            self.bands[band].append(records[:, start:end])

    def add(self, records: np.ndarray) -> None:
        order, bands = self._by_band(records[0])
        self._deal(records.take(order, axis=1), bands)

    def pop_band(self, band: int) -> np.ndarray:
        """Remove and return all records of a non-empty band, in insertion order."""
        return np.concatenate(list(self.bands[band].drain()), axis=1)


class SuffixQueue(BandQueue):
    """Suffix tuples keyed by first symbol, with LCPs relative to the previous tuple in the band."""

    def __init__(self, store: PageStore, bounds: np.ndarray) -> None:
        super().__init__(store, bounds)
        # For each band, the minimum LCP seen since its last tuple was pushed.
        self._passed = np.zeros(len(self.bands), bounds.dtype)

    def push(self, tuples: np.ndarray, selected: np.ndarray) -> None:
        """Enqueue the tuples at the ``selected`` indices. Skipped tuples still bound the LCP."""
        order, bands = self._by_band(tuples[SYMBOL][selected])
        indices = selected[order]
        is_start = run_start_mask(bands)
        records = tuples.take(indices, axis=1)
        updated_bands = bands[is_start]
        records[LCP] = minima_since_last(tuples[LCP], indices, is_start)
        records[LCP, is_start] = np.minimum(
            records[LCP, is_start], self._passed[updated_bands]
        )
        self._deal(records, bands)

        last_indices = np.append(indices[:-1][is_start[1:]], indices[-1:])
        order = np.argsort(last_indices)
        lcps = np.append(tuples[LCP], tuples.dtype.type(np.iinfo(tuples.dtype).max))
        segment_minima = np.minimum.reduceat(
            lcps, np.append(0, last_indices[order] + 1)
        )
        tail_minima = np.minimum.accumulate(segment_minima[::-1])[::-1]
        np.minimum(self._passed, tail_minima[0], out=self._passed)
        self._passed[updated_bands[order]] = tail_minima[1:]
