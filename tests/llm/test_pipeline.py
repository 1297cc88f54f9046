"""End-to-end pipeline tests on synthetic documents, with one case targeting each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rosterbridge.sinks.scratch import materialize
from tests.llm import plain
from tests.support import create_df, rows, values

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_inputs(texts, items=()):
        records = [
            (doc_id, text, "aa" if doc_id else None, None, len(text or ""))
            for doc_id, text in texts
        ]
        docs = plain.with_conflicting_columns(create_df(spark, DOCS_SCHEMA, records))
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = create_df(spark, "item_id long, text string", items)
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_targeted_content(spark, folder_of, tokenizer):
    lines = "\n".join(plain.generate_text(seed, 8) for seed in range(30))
    texts = [
        *[(1, None), (2, ""), (3, "12 !!"), (None, plain.generate_text("no id", 50))],
        *[(4, lines), (5, lines), (6, plain.generate_text("own", 50) + "\n" + lines)],
        *[(7, plain.generate_text("near", 200)), (8, plain.generate_text("near", 205))],
        *[(9, plain.generate_text("twice", 50))] * 2,
        (
            10,
            plain.generate_text("long", 50_000) + " " + plain.generate_text("item", 12),
        ),
    ]
    input_dir = folder_of(texts, [(1, plain.generate_text("item", 30))])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_ids_by_stage = [
        [4, 5, 6, 7, 8, 9, 9, 10],
        [4, 6, 7, 8, 9, 9, 10],
        [4, 6, 7, 9, 10],
        [4, 6, 7, 9],
    ]
    for (_, stage), doc_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        input_df = docs
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == input_df.dtypes and values(docs, "doc_id") == [
            None,
            *doc_ids,
        ]

    retained_rows = rows(docs, "doc_id", "text", "n_chars")
    assert all(
        len(text) == n_chars for _, text, n_chars in retained_rows
    ) and retained_rows[2][2] < len(lines)
    encoded_df = corpus_pipeline.run(spark, input_dir)
    assert rows(encoded_df, "doc_id", "packed_ids") == [
        (doc_id, plain.pack_ids(tokenizer.encode(text).ids))
        for doc_id, text, _ in retained_rows
    ]
    assert plain.conflicting_columns_preserved(encoded_df)


def test_empty_input_returns_no_rows(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).isEmpty()
