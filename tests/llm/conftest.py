from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from rosterbridge.llm.queries import WORD_TOKENIZER
from rosterbridge.llm.vocabulary import resolve_tokenizer_path
from tests.support import create_df


@pytest.fixture
def docs_of(spark):
    """Return a factory for repartitioned DataFrames of ``(doc_id, text)`` rows."""

    def build(records, partitions=3):
        return create_df(spark, "doc_id long, text string", records).repartition(
            partitions
        )

    return build


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)
