"""External-memory induced suffix sorting (SA-IS) with longest common prefixes (LCP).

Follows Nong, Zhang and Chan (2009), with queues in place of the suffix array as in Bingmann,
Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is
*S-type* (small) if it sorts before the next one, otherwise *L-type* (large). An *LMS* suffix is an
S-type preceded by an L-type; ``valleys`` holds their positions. Given the sorted LMS suffixes, an
ascending pass induces the L-type suffixes and a descending pass the S-type. To sort the LMS
suffixes, each LMS substring is replaced by its rank and the reduced text is sorted recursively.

Within a level, a symbol is encoded as ``2 * symbol``, plus 1 if its suffix is S-type. This
preserves suffix order and ensures that tuples of different types share no prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from rosterbridge.llm.arrays import to_binary_array, run_start_mask, concat_ranges
from rosterbridge.llm.suffixes.naming import ranked
from rosterbridge.llm.suffixes.queues import (
    LCP,
    POSITION,
    SYMBOL,
    SuffixQueue,
    minima_since_last,
    stable_argsort,
)
from rosterbridge.llm.suffixes.tapes import PageStore, Tape

_LARGE, _SMALL = 0, 1
_END_SENTINEL = 2 * 0 + _SMALL
# Target number of bands for a level's symbols, unless the bands would be too small or too large.
_BANDS, _LEAST_BAND_ITEMS = 64, 4096

Blocks = Iterator[np.ndarray]


def _filter_blocks(masked_blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> Blocks:
    """Filter each block by its mask and recompute the LCP between the remaining tuples."""
    carried_lcp = 0
    for tuples, mask in masked_blocks:
        indices = np.flatnonzero(mask)
        lcps = np.append(tuples[LCP], np.iinfo(tuples.dtype).max)
        minima = np.minimum.reduceat(lcps, np.append(0, indices + 1))
        minima[0] = min(minima[0], carried_lcp)
        filtered = tuples.take(indices, axis=1)
        carried_lcp = minima[-1]
        filtered[LCP] = minima[:-1]
        if len(indices):
            yield filtered


def _reverse_tape(tape: Tape) -> Blocks:
    """Drain a tape in reverse, shifting LCPs so that each refers to the new predecessor."""
    carried_lcp = 0
    for tuples in tape.drain(backwards=True):
        shifted = tuples.copy()
        shifted[LCP, 0], shifted[LCP, 1:] = carried_lcp, tuples[LCP, :-1]
        carried_lcp = tuples[LCP, -1]
        yield shifted


class _RecursionLevel:
    """One SA-IS level. Each splitter gets its own band, with few suffixes between splitters."""

    def __init__(self, store: PageStore, symbols: Tape, splitters: np.ndarray) -> None:
        self.store, self.size = store, len(symbols)
        self.kind = np.int32 if self.size < 1 << 29 else np.int64
        self.bounds = np.unique(2 * splitters[:, None] + np.arange(3)).astype(self.kind)
        self.text, self.valleys = (
            Tape(store, 64 * store.block_items) for _ in range(2)
        )
        prev_type = _SMALL
        for codes in Tape(store).extend(self._coded(symbols)).drain(backwards=True):
            is_lms = np.diff(codes & 1, prepend=prev_type) > 0
            self.valleys.append(
                (len(self.text) + np.flatnonzero(is_lms)).astype(self.kind)
            )
            self.text.append(codes)
            prev_type = codes[-1] & 1

    def _coded(self, symbols: Tape) -> Blocks:
        """Yield encoded symbols in reverse. A symbol equal to its successor inherits its type."""
        next_code = _END_SENTINEL
        for block in symbols.drain(backwards=True):
            deltas = np.diff(block.astype(self.kind), prepend=next_code >> 1)
            last_change = np.maximum.accumulate(
                np.where(deltas != 0, np.arange(len(block)), -1)
            )
            is_s_type = np.where(
                last_change < 0, next_code & 1, deltas[last_change] < 0
            )
            codes = (2 * block.astype(self.kind) + is_s_type).astype(self.kind)
            next_code = codes[-1]
            yield codes

    def _at(self, positions: np.ndarray) -> np.ndarray:
        codes = self.text.take(positions)
        codes[positions < 0] = -1
        return codes

    def agreement(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        step: int = 1,
        shift: int = 0,
    ) -> np.ndarray:
        """Return the match length for each pair of positions, exact up to ``limit``.

        The lowest ``shift`` bits of each symbol are ignored.
        """

        def symbols_match(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
            return (self._at(left_pos) ^ self._at(right_pos)) >> shift == 0

        lengths = (symbols_match(left, right) & (limit > 0)).astype(left.dtype)
        active, width = np.flatnonzero(lengths), 1
        while len(active):
            offsets = step * (lengths[active] + np.arange(width)[:, None])
            matches = symbols_match(left[active] + offsets, right[active] + offsets)
            n_matched = np.where(matches, width, np.arange(width)[:, None]).min(axis=0)
            lengths[active] += n_matched
            active = active[(n_matched == width) & (lengths[active] < limit[active])]
            width = max(1, min(2 * width, self.store.block_items // (len(active) + 1)))
        return lengths

    def _induced(
        self, tuples: np.ndarray, suffix_type: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each suffix one symbol left; also return indices of ``suffix_type`` results."""
        positions = tuples[POSITION] - 1
        symbols = self._at(positions)
        extended = np.stack([symbols, positions, tuples[LCP] + 1])
        return extended, np.flatnonzero((symbols & 1 == suffix_type) & (positions >= 0))

    def _in_order(self, queued: np.ndarray, suffix_type: int) -> np.ndarray:
        """Sort a multi-symbol band in scan order, adding suffixes induced by runs of one symbol."""
        symbols = queued[SYMBOL]
        positions = queued[POSITION]
        keys = (
            symbols.max() - symbols
            if suffix_type == _SMALL
            else symbols - symbols.min()
        )
        in_run = (symbols & 1 == suffix_type) & (self._at(positions - 1) == symbols)
        indices = np.arange(len(keys))
        repeats = np.zeros_like(keys)
        if len(ends := positions[in_run]):
            run_lengths = np.ones(len(keys), np.int64)
            run_lengths[in_run] += self.agreement(ends - 1, ends, ends, step=-1)
            indices = np.repeat(indices, run_lengths)
            repeats = concat_ranges(0, run_lengths)
            keys = keys[indices].astype(np.int64) * run_lengths.max() + repeats
        order = stable_argsort(keys)
        indices = indices[order]
        repeats = repeats[order]
        is_new_key = run_start_mask(keys[order])
        tuples = queued.take(indices, axis=1)
        tuples[POSITION] -= repeats
        tuples[LCP] = (
            minima_since_last(queued[LCP], indices, is_new_key) * ~is_new_key + repeats
        )
        return tuples

    def _closed(
        self, queued: np.ndarray, suffix_type: int, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Induce suffixes within a multi-symbol band until a fixed point is reached.

        Return the sorted band and its ``_induced`` result, selecting only suffixes in other bands.
        """
        induced = queued[:, :0]
        while True:
            tuples = self._in_order(
                np.concatenate([queued, induced], axis=1), suffix_type
            )
            extended, selected = self._induced(tuples, suffix_type)
            symbols = extended[SYMBOL][selected]
            in_band = (low <= symbols) & (symbols < high)
            indices = selected[in_band & (symbols != tuples[SYMBOL][selected])]
            if len(indices) == induced.shape[1]:
                return tuples, extended, selected[~in_band]
            induced = extended.take(indices, axis=1)
            starts = np.append(0, indices[:-1] + 1)
            induced[LCP] = np.minimum.reduceat(extended[LCP, : indices[-1] + 1], starts)

    def _sweep(self, seeds: Blocks, suffix_type: int) -> Blocks:
        """Yield sorted seeds and induced suffixes: ascending for L-type, descending for S-type."""
        queue = SuffixQueue(self.store, self.bounds)
        for tuples in seeds:
            queue.add(tuples)
        edges = [0, *self.bounds.tolist(), np.iinfo(self.kind).max]
        for band in range(len(queue.bands))[:: -1 if suffix_type == _SMALL else 1]:
            low, high = edges[band : band + 2]
            if high - low == 1:
                for tuples in queue.bands[band].drain():
                    queue.push(*self._induced(tuples, suffix_type))
                    yield tuples
            elif queue.bands[band]:
                tuples, *induced = self._closed(
                    queue.pop_band(band), suffix_type, low, high
                )
                queue.push(*induced)
                yield tuples

    def _stretches(self) -> Iterator[pa.BinaryArray]:
        """Yield the LMS substrings, including both endpoints, as order-preserving bytes."""
        codes = np.empty(0, self.kind)
        big_endian = np.dtype(self.kind).newbyteorder(">")
        for block in self.text.blocks(16 * self.store.block_items):
            codes = np.concatenate([codes, block])
            lms_indices = np.flatnonzero(np.diff(codes & 1) > 0) + 1
            if len(lms_indices):
                data = np.insert(
                    codes, lms_indices[1:-1], codes[lms_indices[1:-1]]
                ).astype(big_endian)
                yield to_binary_array(lms_indices + np.arange(len(lms_indices)), data)
                codes = codes[lms_indices[-1] - 1 :]
        yield to_binary_array(np.arange(2), np.array([_END_SENTINEL], big_endian))

    def _lifted(self, reduced_suffixes: Blocks) -> Blocks:
        """Map reduced-text suffixes to LMS suffixes, with LCPs covering shared LMS substrings."""
        for _, lms_indices, reduced_lcps in reduced_suffixes:
            positions = self.valleys.take(lms_indices)
            lcps = self.valleys.take(lms_indices + reduced_lcps) - positions
            yield np.stack([self._at(positions), positions, lcps])

    def completed(self, blocks: Blocks, depth: int, shift: int = 0) -> Blocks:
        """Extend LCP lower bounds to exact values by direct comparison, capped at ``depth``."""
        last_position = self.size - 1
        for tuples in blocks:
            _, positions, lcps = tuples = tuples.copy()
            predecessors = np.append(last_position, positions[:-1])
            lcps += self.agreement(
                positions + lcps, predecessors + lcps, depth - lcps, shift=shift
            )
            np.minimum(lcps, depth, out=lcps)
            last_position = positions[-1]
            yield tuples

    def descending(self, depth: int) -> Blocks:
        """Yield all suffixes in descending order. This consumes the level."""
        if len(self.valleys) > 1:
            band_items = max(_LEAST_BAND_ITEMS, len(self.valleys) // _BANDS)
            ranks = ranked(
                self.store, self._stretches(), min(band_items, self.store.block_items)
            )
            # An LMS substring covers at least two symbols, so the next level needs half the depth.
            reduced_suffixes = _RecursionLevel(self.store, *ranks).descending(
                (depth + 1) // 2
            )
        else:
            reduced_suffixes = iter([np.zeros((3, 1), self.kind)])
        sorted_lms = Tape(self.store).extend(
            self.completed(self._lifted(reduced_suffixes), depth)
        )
        self.valleys.clear()
        # The end sentinel is never induced, so it seeds both passes.
        l_suffixes = _filter_blocks(
            (tuples, (tuples[SYMBOL] & 1 == _LARGE) | (tuples[SYMBOL] == _END_SENTINEL))
            for tuples in self._sweep(_reverse_tape(sorted_lms), _LARGE)
        )
        yield from self._sweep(
            _reverse_tape(Tape(self.store).extend(l_suffixes)), _SMALL
        )
        self.text.clear()


def sorted_suffixes(
    store: PageStore, symbols: Tape, alphabet_size: int, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of positions in descending suffix order, with each one's LCP to the previous.

    Consumes ``symbols``. There must be at least two, all less than ``alphabet_size``, and the last
    must be the only 0. An LCP greater than ``depth`` is reported as at least ``depth``.
    """
    level = _RecursionLevel(store, symbols, np.arange(alphabet_size))
    for tuples in level.completed(level.descending(depth), depth, shift=1):
        yield tuples[POSITION], tuples[LCP]
