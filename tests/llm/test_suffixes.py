"""Compare induced suffix sorting with a naive suffix sort."""

from __future__ import annotations

import os
import random
import tracemalloc
from contextlib import closing

import numpy as np
import pytest

from rosterbridge.llm.suffixes.induction import sorted_suffixes
from rosterbridge.llm.suffixes.tapes import PageStore, Tape
from tests.llm.plain import generate_text


def fibonacci_word(min_length: int) -> bytes:
    previous, current = b"b", b"a"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


def generate_repetitive_text(seed: int) -> bytes:
    rng = random.Random(seed)
    patterns = [bytes(rng.choices(b"abcd", k=rng.randint(1, 9))) for _ in range(6)]
    return b"".join(rng.choice(patterns) * rng.randint(1, 12) for _ in range(25))


TEXTS = {
    "one byte": b"a",
    "one run": b"a" * 200,
    "rising and falling": bytes([*range(1, 200), *range(200, 0, -1)]),
    "periodic": b"abcab" * 90,
    "fibonacci": fibonacci_word(900),
    "copied prose": (
        generate_text(1, 60) + generate_text(2, 40) + generate_text(1, 50)
    ).encode(),
    **{f"repetitive {seed}": generate_repetitive_text(seed) for seed in range(8)},
}


def build_tape(store: PageStore, text: bytes) -> Tape:
    symbols = np.frombuffer(text + b"\0", np.uint8)
    return Tape(store).extend(
        symbols[start : start + 500] for start in range(0, len(symbols), 500)
    )


@pytest.mark.parametrize("memory_bytes", [2_000, 1 << 24])
@pytest.mark.parametrize("depth", [7, 10_000])
@pytest.mark.parametrize("name", TEXTS)
def test_suffix_and_lcp_arrays_match_brute_force(tmp_path, name, depth, memory_bytes):
    text = TEXTS[name]
    with closing(PageStore(tmp_path.as_uri(), memory_bytes)) as store:
        blocks = list(sorted_suffixes(store, build_tape(store, text), 256, depth))
    positions, lcp_lengths = (np.concatenate(part).tolist() for part in zip(*blocks))

    assert positions == sorted(
        range(len(text) + 1), key=lambda pos: text[pos:], reverse=True
    )
    assert [min(length, depth) for length in lcp_lengths] == [
        min(len(os.path.commonprefix([text[prev_pos:], text[pos:]])), depth)
        for prev_pos, pos in zip([len(text), *positions], positions)
    ]


def test_shard_exceeding_memory_budget_spills_to_disk(tmp_path):
    text = (generate_text("long", 20_000, "abc") * 2).encode()
    memory_budget = 1 << 21
    tracemalloc.start()
    with closing(PageStore(tmp_path.as_uri(), memory_budget)) as store:
        suffixes = sorted_suffixes(store, build_tape(store, text), 256, 100)
        n_repeated = sum(int((lcp_lengths >= 100).sum()) for _, lcp_lengths in suffixes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert n_repeated == len(text) // 2 - 99
    assert store.spilled_bytes > 2 * memory_budget and peak_bytes < 2.5 * memory_budget
    assert not list(tmp_path.iterdir())
