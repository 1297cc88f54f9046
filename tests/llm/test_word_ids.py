from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterbridge.llm.arrays import EncodedWords
from rosterbridge.llm.queries import BYTE_TOKENIZER
from rosterbridge.llm.vocabulary import resolve_tokenizer_path
from rosterbridge.llm.word_ids import WordEncoder

SIMPLE_WORDS = [
    "a",
    "The",
    "HOUSE.",
    "Größe,",
    "été?",
    "ΟΔΟΣ",
    "Привет!",
    "ǅ",
    "long" * 5000,
]
EDGE_CASE_WORDS = [
    "",
    ".",
    "it's",
    "end..",
    "İz",
    "e\u0301",
    "a\xa0b",
    "x</w>",
    "<|endoftext|>",
    "漢字",
]


@pytest.fixture(scope="module")
def encoder(tokenizer) -> WordEncoder:
    return WordEncoder(tokenizer)


def assert_same_ids(
    encoder: WordEncoder, tokenizer: Tokenizer, words: list[str]
) -> None:
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(words, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(words, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    "words",
    [[], SIMPLE_WORDS, EDGE_CASE_WORDS, sorted(2 * SIMPLE_WORDS + EDGE_CASE_WORDS)],
)
def test_simple_and_edge_case_words_match_tokenizer_in_order(encoder, tokenizer, words):
    assert encoder.has_shortcut
    assert_same_ids(encoder, tokenizer, words)


def test_code_points_match_tokenizer_in_every_word_position(encoder, tokenizer):
    templates = ["{}", "{}b", "b{}", "b{}d", "{}."]
    words = [
        template.format(chr(code_point))
        for code_point in range(0x500)
        for template in templates
    ]
    assert_same_ids(encoder, tokenizer, words)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("abStTéÉßİıΣςяЯ.,!'-1\u0301\u0308", max_size=6), max_size=80))
def test_mixed_letters_punctuation_and_diacritics_match_tokenizer(
    encoder, tokenizer, words
):
    assert_same_ids(encoder, tokenizer, words)


def test_corpus_words_match_tokenizer(encoder, tokenizer, data_root):
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].drop_null()
    assert_same_ids(
        encoder, tokenizer, EncodedWords.of(texts.combine_chunks()).distinct.to_pylist()
    )


def test_fast_path_disabled_without_end_of_word_suffix_or_with_simple_added_token(
    tokenizer_path,
):
    extended_tokenizer = Tokenizer.from_file(tokenizer_path)
    extended_tokenizer.add_tokens(["ouse"])
    for tokenizer in (
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)),
        extended_tokenizer,
    ):
        encoder = WordEncoder(tokenizer)
        assert not encoder.has_shortcut
        assert_same_ids(encoder, tokenizer, SIMPLE_WORDS + EDGE_CASE_WORDS)
