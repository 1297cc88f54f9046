from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from rosterbridge.llm.line_chunks import (
    drop_repeated_chunks,
    line_chunks,
    remove_repeated_chunks,
)
from tests.llm import plain
from tests.support import rows


def generate_lines(seed: object, count: int) -> str:
    return "\n".join(plain.generate_words(seed, count))


def chunks_by_id(docs, **options) -> dict:
    return dict(rows(docs, "doc_id", line_chunks(**options).content))


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_chunking_is_lossless_and_shift_resistant(docs_of, min_lines):
    text = generate_lines("shared", 400)
    chunks = chunks_by_id(
        docs_of([(1, text), (2, "one more\n" + text)]), min_lines=min_lines
    )
    assert "\n".join(chunks[1]) == text
    assert min(chunk.count("\n") + 1 for chunk in chunks[1]) == min_lines
    assert len(chunks[1]) == pytest.approx(400 / (2 * min_lines - 1), rel=0.2)
    assert len(set(chunks[1]) - set(chunks[2])) <= 2


def test_keeps_only_first_occurrence_of_multiline_chunks(docs_of):
    rng = random.Random(1)
    passages = [generate_lines(seed, rng.randint(1, 14)) for seed in range(12)]
    records = [
        (n, "\n".join(rng.choices(passages, k=rng.randint(1, 5)))) for n in range(60)
    ]
    records.append((60, "\n".join([passages[0], generate_lines("long", 20_000)] * 2)))
    seen, expected = set(), []
    for doc_id, chunks in sorted(chunks_by_id(docs_of(records)).items()):
        retained_chunks = []
        for chunk in chunks:
            if chunk not in seen or "\n" not in chunk:
                retained_chunks.append(chunk)
            seen.add(chunk)
        expected.append(
            (doc_id, "\n".join(retained_chunks), len(chunks) - len(retained_chunks))
        )
    assert (
        rows(remove_repeated_chunks(docs_of(records)).drop("removed_lines")) == expected
    )


def test_hash_collisions_are_resolved_by_byte_comparison(docs_of, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda value: length(value).cast("long"))
    result_df = remove_repeated_chunks(docs_of([(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]))
    assert rows(result_df) == [
        (1, "a\nb", 0, ()),
        (2, "c\nd", 0, ()),
        (3, "", 1, (0, 1)),
    ]


def test_handles_edge_case_rows(docs_of):
    unchanged_records = [
        *plain.EDGE_CASE_DOCS,
        (6, "a\nb"),
        (6, "a\nb"),
        (7, "\n\n\n"),
        (8, "\n\n\n"),
        (9, "a"),
    ]
    docs = plain.with_conflicting_columns(docs_of([*unchanged_records, (None, "a\nb")]))
    result_df = remove_repeated_chunks(docs.withColumn("Removed_Lines", lit("stale")))
    assert rows(result_df, "doc_id", "text") == plain.in_order(
        [*unchanged_records, (None, "")]
    )
    assert result_df.columns == [*docs.columns, "removed_lines", "n_removed_chunks"]

    deduped_df = drop_repeated_chunks(docs)
    assert rows(deduped_df, "doc_id", "text") == plain.in_order(unchanged_records)
    assert deduped_df.columns == docs.columns and plain.conflicting_columns_preserved(
        deduped_df
    )
    assert remove_repeated_chunks(docs_of([])).isEmpty()
