"""Helpers for locating ``tokenizers`` files and using them in Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterbridge.errors import JobError
from rosterbridge.sinks.location import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise JobError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return f"{folder}/{name}"


def read_tokenizer_json(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a local file or any URI that Spark can read."""
    return (
        Location(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )


def broadcast_tokenizer_json(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(read_tokenizer_json(spark, path))


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> Tokenizer:
    """Parse a tokenizer and disable truncation and padding. Cached per worker across tasks."""
    # A task has one core, but by default the library starts a thread for every core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(
    tokenizer: Tokenizer, texts: Sequence[str], texts_per_call: int = 1000
) -> pa.ListArray:
    """Return the token IDs of each text, without adding special tokens."""
    chunks = [pa.array([], TOKEN_IDS_TYPE)]
    for start in range(0, len(texts), texts_per_call):
        batch = texts[start : start + texts_per_call]
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(chunks)


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether encoding word by word gives the same token IDs as encoding the whole text.

    The check uses a probe string that contains every ASCII whitespace character.
    """
    probe = " One two,  3\tfour's\n\n(five)\r\n6\v.\f!seven "
    text_ids, *ids_per_word = encode_texts(
        tokenizer, [probe, *probe.split()]
    ).to_pylist()
    return text_ids == [token_id for word_ids in ids_per_word for token_id in word_ids]
