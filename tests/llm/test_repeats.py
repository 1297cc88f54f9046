from __future__ import annotations

import random

import pytest

from rosterbridge.llm.repeats import remove_repeats
from tests.llm import plain
from tests.support import rows

RESULT_COLUMNS = "doc_id", "removed_spans", "kept_bytes"


def generate_overlapping_docs(window: int) -> list[tuple[int, str]]:
    """Generate texts with shared substrings near the window size, periodic runs and boilerplate."""
    rng = random.Random(window)
    source = plain.generate_text("source", 1500, "abcdé")
    boilerplate = plain.generate_text("boilerplate", window)

    def sample_fragment() -> str:
        start = rng.randrange(len(source))
        length = window + rng.randint(-3, 3)
        return rng.choice(
            [
                source[start : start + rng.randint(1, 3 * window)],
                boilerplate[:length],
                boilerplate[: 2 * window // 3],
                rng.choice(["!", "ab", "xyz "]) * rng.randint(window // 4, window + 2),
                str(rng.random()),
            ]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 9))) for _ in range(150)
    ]
    return list(enumerate([*texts[:100], source, *texts[90:], source]))


@pytest.mark.parametrize(
    ("window", "limits"),
    [(100, {}), (100, {"shard_bytes": 4000}), (12, {"memory_bytes": 1 << 18})],
    ids=["ordinary", "crowded owners", "little memory"],
)
def test_removed_spans_match_brute_force(docs_of, window, limits):
    records = generate_overlapping_docs(window)
    result_df = remove_repeats(docs_of(records), window, **limits)
    assert rows(result_df, *RESULT_COLUMNS) == plain.remove_repeated_spans(
        records, window
    )


def test_handles_boundary_lengths_overlaps_and_long_text(docs_of):
    text_a = plain.generate_text(1, 30)
    text_b = plain.generate_text(2, 30)
    long_text = plain.generate_text("long", 90_000)
    texts = [
        *[
            text_a[:100],
            "#" + text_a[:100] + "#",
            "%" + text_a[:99] + "%",
            "z" * 101,
            "y" * 100,
        ],
        *[text_b[:60], text_b[60:120], text_b[:120]],
        long_text + "#" + long_text[262_000:268_000],
    ]
    result_df = remove_repeats(docs_of(enumerate(texts)))
    assert rows(result_df, *RESULT_COLUMNS) == plain.remove_repeated_spans(
        list(enumerate(texts)), 100
    )
    removed_counts = [count for _, count in rows(result_df, "doc_id", "n_removed")]
    assert removed_counts == [0, 100, 0, 100, 0, 0, 0, 0, 6000]


def test_handles_edge_case_rows(docs_of):
    text = plain.generate_text("odd", 30)[:120]
    ties = [
        (6, text),
        (6, text),
        (None, text),
        (7, "+" + text[::-1]),
        (7, "-" + text[::-1]),
    ]
    result_df = remove_repeats(
        plain.with_conflicting_columns(docs_of([*plain.EDGE_CASE_DOCS, *ties]))
    )
    assert rows(
        result_df.filter("n_removed > 0"), "doc_id", "n_bytes", "n_removed"
    ) == [
        (None, 120, 120),
        (7, 121, 120),
    ]
    assert rows(result_df.filter("doc_id < 3"), *RESULT_COLUMNS) == [
        (1, (), b""),
        (2, (), b""),
    ]
    assert result_df.count() == 13 and plain.conflicting_columns_preserved(result_df)
    assert remove_repeats(docs_of([])).isEmpty()
