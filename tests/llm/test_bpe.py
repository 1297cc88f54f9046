from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from rosterbridge.llm import bpe
from rosterbridge.llm.queries import BYTE_TOKENIZER
from rosterbridge.llm.vocabulary import resolve_tokenizer_path
from tests.llm import plain
from tests.support import create_df, rows


def generate_edge_case_texts() -> list[str]:
    """Generate random texts that exercise normalization, pre-tokenization and special tokens."""
    parts = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'",
        "the",
        "İ",
        "Σ",
        "e",
        "\u0301",
        "\u1100",
        "\u1161",
        "1",
        "٣",
        "!",
        "😀",
        " ",
        " ",
        "\n",
        "\xa0",
        "\x85",
        "\u2003",
        "\x1f",
        "\u200b",
    ]
    rng = random.Random(2)
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)]


@pytest.mark.parametrize("max_common_words", [0, 20, bpe.MAX_COMMON_WORDS])
def test_encode_and_decode_match_reference_tokenizer(
    docs_of, tokenizer, tokenizer_path, max_common_words
):
    long_text = plain.generate_text("long", 40_000)
    records = [
        *plain.EDGE_CASE_DOCS,
        *enumerate(generate_edge_case_texts(), 10),
        (6, f"{long_text} {long_text} {'x' * 5000}"),
    ]
    expected = []
    for doc_id, text in records:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), plain.pack_ids(ids), decoded))

    docs = plain.with_conflicting_columns(docs_of(records))
    result = bpe.decode(
        bpe.encode(docs, tokenizer_path, max_common_words), tokenizer_path
    )
    assert rows(
        result, "doc_id", "n_tokens", "packed_ids", "decoded"
    ) == plain.in_order(expected)
    assert plain.conflicting_columns_preserved(result)


def test_decode_skips_unknown_ids_and_avoids_shuffle(spark, tokenizer_path, capsys):
    records = [(1, None), (2, []), (3, [320, None, 999_999, 49407])]
    decoded = bpe.decode(
        create_df(spark, "n int, ids array<int>", records), tokenizer_path
    )
    assert rows(decoded) == [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")]
    decoded.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan


def test_whitespace_preserving_tokenizer_supports_decode_only(spark, docs_of):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    text = "Naïve  text,\n東京"
    encoded = create_df(
        spark, "ids array<int>", [(Tokenizer.from_file(path).encode(text).ids,)]
    )
    assert rows(bpe.decode(encoded, path)) == [(text,)]
    with pytest.raises(ValueError):
        bpe.encode(docs_of([(1, text)]), path)


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(docs_of, tokenizer_path, records):
    result = bpe.decode(bpe.encode(docs_of(records), tokenizer_path), tokenizer_path)
    assert rows(result) == [(1, 0, b"", "")] * len(records)
