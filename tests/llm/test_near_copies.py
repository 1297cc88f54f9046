from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rosterbridge.llm import near_copies
from rosterbridge.llm.near_copies import drop_near_duplicates, mark_near_duplicates
from rosterbridge.llm.sketches import Similarity
from tests.llm import plain
from tests.support import create_df, rows, values

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id"


def generate_near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate borderline near-duplicates, a chain of edits, and texts with shared boilerplate."""
    rng, texts = random.Random(3), []

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"{rng.random()}" if n in positions else word
            for n, word in enumerate(words)
        ]

    for length, n_copies in [(30, 10), (120, 70), (900, 8)]:
        original = plain.generate_words(length, length)
        texts += [
            replace_random_words(original, rng.randint(0, 1 + length // 30))
            for _ in range(n_copies)
        ]
    texts.append(plain.generate_words("chain", 200))
    for _ in range(15):
        texts.append(replace_random_words(texts[-1], 4))
    boilerplate = plain.generate_words("boilerplate", 60)
    texts += [
        boilerplate + plain.generate_words(n, rng.randint(5, 25)) for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(("width", "block_bytes"), [(4, 1 << 19), (4, 8192), (5, 3000)])
def test_connected_components_match_brute_force(docs_of, width, block_bytes):
    records = generate_near_duplicate_docs()
    marked_df = mark_near_duplicates(docs_of(records), Similarity(width), block_bytes)
    assert rows(marked_df, *RESULT_COLUMNS) == plain.find_near_duplicates(
        records, width
    )


def test_large_cluster_with_dissimilar_head_takes_linear_work(spark, monkeypatch):
    text = plain.generate_text("mass", 60)
    link_inputs = []
    records = [
        (0, plain.generate_text("head", 60)),
        *[(n, f"{text} {n}") for n in range(1, 2001)],
    ]
    texts_df = create_df(spark, "node long, text string", records)
    members_df = texts_df.selectExpr("node", "0L head", "1 weight", "50 blocks").filter(
        "node > 0"
    )
    original_links = near_copies._links

    def spy_on_links(*args):
        link_inputs.append(args[0])
        return original_links(*args)

    monkeypatch.setattr(near_copies, "_links", spy_on_links)
    components_df = near_copies._connect_neighbourhoods(
        members_df, texts_df, Similarity(), block_bytes=40
    )
    assert values(components_df, "component") == [1] * 2000
    assert sum(df.count() for df in link_inputs) < 3 * 2000


def test_handles_threshold_boundary_letter_case_and_extreme_lengths(docs_of):
    at_threshold = plain.generate_words("edge", 1003)
    long_text = plain.generate_text("long", 150_000)
    below_threshold = plain.generate_words("below", 1003)
    texts = [
        *[
            " ".join(at_threshold),
            " ".join(at_threshold[:803]),
            " ".join(below_threshold),
            " ".join(below_threshold[:802]),
        ],
        *[
            "Two words",
            "two\tWORDS",
            "two",
            "É",
            "é",
            "a a a a a a",
            "a a a a",
            "a a a",
        ],
        *[long_text, long_text + " and more"],
    ]
    actual = rows(
        mark_near_duplicates(docs_of(enumerate(texts)), Similarity(4)), *RESULT_COLUMNS
    )
    assert actual == plain.find_near_duplicates(list(enumerate(texts)), 4)
    assert [component for *_, component in actual] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
    ]


def test_unshared_count_uses_bottom_k_of_sketch_union():
    texts = [
        plain.generate_text("shared", size) + " " + plain.generate_text(size, 9)
        for size in (9, 40, 300)
    ]
    sketches = Similarity().sketches(pa.array(texts))
    hash_sets = [set(row[mask]) for row, mask in zip(sketches.values, sketches.in_use)]
    for index, hashes in enumerate(hash_sets):
        expected = [
            len(set(sorted(hashes | other)[:64]) - (hashes & other))
            for other in hash_sets
        ]
        assert sketches.unshared(index, np.arange(3)).tolist() == expected


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError):
        Similarity(sketch_size=4)


def test_handles_edge_case_rows(docs_of):
    text = plain.generate_text("tie", 100)
    ties = [(None, text), (7, text + " a"), (7, text + " b"), (8, "")]
    docs = plain.with_conflicting_columns(docs_of([*plain.EDGE_CASE_DOCS, *ties]))
    assert rows(mark_near_duplicates(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 7, False),
        *[(doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 4, 5, 5, 7, 7, 8)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert values(deduped_df, "doc_id") == [None, 1, 2, 3, 4, 5, 5, 7, 8]
    assert deduped_df.columns == docs.columns and plain.conflicting_columns_preserved(
        deduped_df
    )
    assert mark_near_duplicates(docs_of([])).isEmpty()
