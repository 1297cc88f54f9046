from __future__ import annotations

import random

import pytest

from rosterbridge.llm.contamination import drop_contaminated, mark_contamination
from tests.llm import plain
from tests.support import create_df, rows, values

RESULT_COLUMNS = "doc_id", "n_words", "n_hit", "item_ids"


@pytest.fixture
def items_of(spark):
    return lambda records: create_df(spark, "item_id long, text string", records)


@pytest.mark.parametrize(
    "options", [{}, {"gram": 1}, {"gram": 10}, {"max_filter_bits": 64}], ids=str
)
def test_contamination_matches_brute_force(docs_of, items_of, options):
    rng = random.Random(5)
    sources = [
        plain.generate_words(length, length) for length in (*range(1, 13), 40, 41)
    ]
    sources += [["la"] * 12, ["to", "be"] * 8, sources[-1][5:25]]

    def sample_excerpt() -> list[str]:
        source = rng.choice(sources)
        start = rng.choice([0, rng.randrange(len(source))])
        return source[start : start + rng.randint(7, 14)]

    def render_text(words: list[str]) -> str:
        separators = [" ", " ", ", ", "\n", "_", "-"]
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice(separators) for word in words
        )

    items = list(enumerate(map(render_text, sources)))
    docs = [
        (n, render_text([word for _ in range(n % 4) for word in sample_excerpt()]))
        for n in range(300)
    ]
    marked_df = mark_contamination(docs_of(docs), items_of(items), **options)
    assert rows(marked_df, *RESULT_COLUMNS) == plain.find_contamination(docs, items)


def test_spans_are_maximal_and_stay_within_a_document(docs_of, items_of):
    words = plain.generate_words("item", 30)
    filler = plain.generate_text("filler", 200_000)
    texts = [
        words[:9],
        words[9:18],
        [filler, *words[3:20], "é", *words[:10]],
        ["É", *words[1:10]],
    ]
    docs = docs_of(enumerate(map(" ".join, texts)), partitions=1)
    marked_df = mark_contamination(docs, items_of([(1, " ".join(words))]))
    assert rows(marked_df.filter("contaminated"), "doc_id", "hit_spans") == [
        (2, ((200_000, 200_017), (200_018, 200_028)))
    ]


def test_handles_edge_case_rows(docs_of, items_of):
    records = [
        (1, None),
        (2, "?!"),
        (10, "Naïve 東京"),
        *[(9, "listed")] * 2,
        (None, "shared"),
    ]
    docs = plain.with_conflicting_columns(docs_of(plain.EDGE_CASE_DOCS))
    items = plain.with_conflicting_columns(items_of(records))
    marked_df = mark_contamination(docs, items)
    assert rows(marked_df, *RESULT_COLUMNS) == plain.find_contamination(
        plain.EDGE_CASE_DOCS, records
    )
    assert (
        rows(marked_df.filter("doc_id = 4"), "n_hit", "item_ids")
        == [(3, ("10", "9"))] * 2
    )

    clean_df = drop_contaminated(docs, items)
    assert values(clean_df, "doc_id") == [None, 1, 2, 3, 5]
    assert clean_df.columns == docs.columns and plain.conflicting_columns_preserved(
        clean_df
    )
    assert drop_contaminated(docs, items_of([])).count() == len(plain.EDGE_CASE_DOCS)
    assert mark_contamination(docs_of([]), items).isEmpty()
