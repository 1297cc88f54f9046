"""Compare query results on generated tables with SQL, tokenizer and brute-force references."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rosterbridge.llm import queries, sql
from tests.llm import plain
from tests.support import assert_same, rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple[int, str]]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer) -> dict[int, list[int]]:
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DEDUP),
        (queries.near_dedup, sql.NEAR_DEDUP),
        (queries.decontamination, sql.DECONTAMINATION),
    ],
    ids=["exact_dedup", "near_dedup", "decontamination"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        assert_same(query(spark, folder), conn.sql(statement).to_arrow_table())


def test_token_files_contain_tokenizer_ids_in_order(spark, folder, token_ids):
    ids_with_eos = {doc_id: [*ids, queries.END_ID] for doc_id, ids in token_ids.items()}
    starts = accumulate(map(len, ids_with_eos.values()), initial=0)
    assert rows(queries.token_files(spark, folder)) == [
        (doc_id, start, len(ids), zlib.crc32(plain.pack_ids(ids)))
        for (doc_id, ids), start in zip(ids_with_eos.items(), starts)
    ]


def test_bpe_round_trip_matches_tokenizer(spark, folder, token_ids, tokenizer):
    assert rows(queries.bpe_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids),
            sha256(plain.pack_ids(ids)).hexdigest(),
            sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    ]


def test_suffix_dedup_matches_brute_force(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    assert rows(queries.suffix_dedup(spark, folder)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in plain.remove_repeated_spans(texts, 100)
    ]


def test_language_id_is_accurate_on_held_out_docs(spark, folder):
    labels_df = queries.read_table(spark, folder).select("doc_id", "lang")
    predictions_df = queries.language_id(spark, folder).join(labels_df, "doc_id")
    actual = rows(
        predictions_df, "doc_id", "held_out", col("lang") == col("lang_pred"), "score"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in actual
    )
    assert all(0 <= score <= 1 for *_, score in actual)
    correct_flags = [is_correct for _, held_out, is_correct, _ in actual if held_out]
    assert sum(correct_flags) >= 0.97 * len(correct_flags) > 0


def test_line_dedup_removes_only_lines_retained_elsewhere(spark, folder, texts):
    actual = rows(queries.line_dedup(spark, folder))
    seen = set()
    assert len(actual) == len(texts) and any(
        n_removed_chunks for _, _, n_removed_chunks, _ in actual
    )
    for (_, original_text), (_, deduped_text, _, removed_lines) in zip(texts, actual):
        retained_lines = [
            line
            for index, line in enumerate(original_text.split("\n"))
            if index not in removed_lines
        ]
        assert deduped_text == "\n".join(retained_lines)
        seen.update(retained_lines)
        assert seen.issuperset(original_text.split("\n"))


def test_token_counts_cover_every_word(spark, folder, texts):
    for (_, text), (_, n_words, n_tokens, n_unknown) in zip(
        texts, rows(queries.token_counts(spark, folder)), strict=True
    ):
        assert len(text.encode().split()) == n_words <= n_tokens <= len(text.encode())
        assert n_unknown == 0


def test_rendered_conversation_contains_every_turn(spark, folder):
    rendered = dict(rows(queries.chat_format(spark, folder), "conv_id", "text"))
    turns_df = queries.read_table(spark, folder, "conversations")
    for conv_id, role, text in rows(turns_df, "conv_id", "role", "text"):
        assert f"<|im_start|>{role}\n{text}<|im_end|>\n" in rendered[conv_id]
