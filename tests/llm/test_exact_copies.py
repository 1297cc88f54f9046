from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterbridge.llm import exact_copies
from rosterbridge.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tests.llm import plain
from tests.support import rows


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 4), (7, 2), (11, 3)])
def test_duplicate_groups_are_independent_of_partitions_and_fan_in(
    docs_of, partitions, fan_in
):
    # Skew the data: a third of all rows are duplicates of one text.
    groups = {doc_id: 0 if doc_id % 3 == 0 else doc_id % 173 for doc_id in range(900)}
    separators = [" ", "\t", " \r\n ", "\v\f"]
    docs = docs_of(
        [(n, f"text{separators[n % 4]}{group}") for n, group in groups.items()],
        partitions,
    )
    expected = []
    for doc_id, group in groups.items():
        members = [other_id for other_id in groups if groups[other_id] == group]
        digest = sha256(f"text {group}".encode()).hexdigest()
        expected.append(
            (doc_id, members[0], len(members), doc_id == members[0], digest)
        )
    assert (
        rows(mark_exact_duplicates(docs, fan_in, run_entries=16).drop("text"))
        == expected
    )


def test_normalizes_only_ascii_whitespace_runs(docs_of):
    long_text = plain.generate_text("long", 200_000)
    texts = [
        "a b",
        "a \n b",
        " a b",
        "A b",
        "a\xa0b",
        long_text,
        long_text + ".",
        long_text.replace(" ", "\n"),
    ]
    marked_df = mark_exact_duplicates(docs_of(enumerate(texts)))
    assert [keep_id for _, keep_id in rows(marked_df, "doc_id", "keep_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        5,
    ]


def test_hash_collisions_are_resolved_by_byte_comparison(docs_of, monkeypatch):
    # Force all digests and checksums of normalized texts to collide.
    monkeypatch.setattr(exact_copies, "_spelling", lambda: col("text"))
    monkeypatch.setattr(exact_copies, "digest_of", lambda text: lit(bytes(32)))
    monkeypatch.setattr(F, "xxhash64", lambda value: lit(0))
    marked_df = mark_exact_duplicates(
        docs_of([(1, "abc"), (2, "abc"), (3, "xyz"), (4, "longer")])
    )
    assert rows(marked_df, "doc_id", "keep_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_handles_edge_case_rows(docs_of, capsys):
    docs = plain.with_conflicting_columns(docs_of([*plain.EDGE_CASE_DOCS, (None, "")]))
    marked_df = mark_exact_duplicates(docs)
    assert rows(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        *[(4, 4, 2, True)] * 2,
        *[(5, 5, 1, True)] * 2,
    ]
    marked_df.explain()
    assert "Python" not in capsys.readouterr().out

    deduped_df = drop_exact_duplicates(docs)
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [None, 1, 3, 4, 5, 5]
    assert deduped_df.columns == docs.columns and plain.conflicting_columns_preserved(
        deduped_df
    )
    assert mark_exact_duplicates(docs_of([])).isEmpty()
