"""Queries that run each operator on a full corpus table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``benchmark.parquet`` and ``conversations.parquet``.
Where an operator's output is large, its query returns digests that can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from rosterbridge.functions.columns import fill_null
from rosterbridge.llm import bpe
from rosterbridge.llm.chat import format_chats
from rosterbridge.llm.contamination import mark_contamination
from rosterbridge.llm.exact_copies import mark_exact_duplicates
from rosterbridge.llm.language import fit_language_model, identify_language
from rosterbridge.llm.line_chunks import remove_repeated_chunks
from rosterbridge.llm.near_copies import mark_near_duplicates
from rosterbridge.llm.repeats import remove_repeats
from rosterbridge.llm.sketches import Similarity
from rosterbridge.llm.token_counts import count_tokens, read_automaton
from rosterbridge.llm.token_files import read_token_files, write_token_files
from rosterbridge.llm.vocabulary import resolve_tokenizer_path
from rosterbridge.sinks.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for compute-heavy work, repartitioning if needed to use all cores."""
    docs = read_table(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each text."""
    cleaned = remove_repeated_chunks(read_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_removed_chunks", "removed_lines")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are equal after whitespace normalisation and mark which to keep."""
    marked = mark_exact_duplicates(read_table(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the ids ``held_out`` from training.

    Rows with a null id are in neither the holdout set nor the training set.
    """
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", fill_null(held_out, False).alias("held_out"), "lang_pred", "score"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 80% Jaccard similarity of four-word shingles."""
    marked = mark_near_duplicates(
        read_documents(spark, data_dir), Similarity(shingle_words=4)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    automaton = read_automaton(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    counts = count_tokens(read_documents(spark, data_dir), automaton)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return one row per document.

    Without ``output_dir``, the files go to shared storage and last as long as the session.
    """
    folder = output_dir or create_scratch_folder(spark).uri
    write_token_files(
        read_table(spark, data_dir),
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode(
        read_documents(spark, data_dir).select("doc_id", "text"), tokenizer
    )
    encoded = encoded.withColumn("ids_sha256", sha2("packed_ids", 256)).drop(
        "packed_ids"
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it as ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings; return counts and a digest of what remains."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
