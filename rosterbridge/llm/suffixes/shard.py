"""Find the windows in a shard's passages that duplicate an earlier window in the same shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from rosterbridge.llm.arrays import flatten_bytes, run_start_mask
from rosterbridge.llm.suffixes.induction import sorted_suffixes
from rosterbridge.llm.suffixes.queues import BandQueue
from rosterbridge.llm.suffixes.tapes import PageStore, Tape

# Symbol encoding: 0 terminates the shard, 1 terminates a passage, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2


def _find_duplicate_positions(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]], window: int
) -> Iterator[np.ndarray]:
    """Yield all but the leftmost position in each run of suffixes sharing ``window`` symbols."""
    leftmost = 0
    for positions, lcps in suffixes:
        positions = np.append(leftmost, positions)
        is_run_start = np.append(True, lcps < window)
        first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))
        leftmost = first_positions[-1]
        yield positions[positions != first_positions[np.cumsum(is_run_start) - 1]]


def _positions_to_spans(
    passages: np.ndarray, positions: np.ndarray, window: int
) -> pa.RecordBatch:
    """Convert sorted window positions in the shard to byte spans in the source documents."""
    docs, variants, offsets, starts, ends = passages
    passage_indices = np.searchsorted(starts, positions, side="right") - 1
    in_bounds = positions + window <= ends[passage_indices]
    positions = positions[in_bounds]
    passage_indices = passage_indices[in_bounds]
    is_run_start = run_start_mask(positions - np.arange(len(positions)))
    passage_indices = passage_indices[is_run_start]
    shift = offsets[passage_indices] - starts[passage_indices]
    return pa.record_batch(
        {
            "doc": docs[passage_indices],
            "variant": variants[passage_indices],
            "start": shift + positions[is_run_start],
            "end": shift + positions[np.roll(is_run_start, -1)] + window,
        }
    )


def find_repeats_in_shard(
    passages: Iterable[pa.RecordBatch], window: int, store: PageStore
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc, variant, start, end)`` spans of the windows that duplicate an earlier one.

    ``passages`` must be small batches of ``(doc, variant, offset, data)`` in corpus order.
    """
    symbols, tables, table_ends = Tape(store), [], []
    for batch in passages:
        data, bounds = flatten_bytes(batch["data"])
        starts = len(symbols) + bounds[:-1] + np.arange(len(batch))
        keys = [batch[name].to_numpy() for name in ("doc", "variant", "offset")]
        tables.append(store.put(np.stack([*keys, starts, starts + np.diff(bounds)])))
        symbols.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, bounds[1:], _SEPARATOR)
        )
        table_ends.append(len(symbols))
    symbols.append(np.zeros(1, np.int16))

    duplicates = BandQueue(store, np.array(table_ends))
    suffixes = sorted_suffixes(store, symbols, _FIRST_BYTE + 256, window)
    for positions in _find_duplicate_positions(suffixes, window):
        duplicates.add(positions[None])
    for band, table in enumerate(tables):
        if duplicates.bands[band]:
            yield _positions_to_spans(
                store.pop(table), np.sort(duplicates.pop_band(band)[0]), window
            )
