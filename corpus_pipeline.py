"""Convert raw documents to token ids: language filter, deduplication, decontamination and BPE.

Each stage takes the full output of the previous one, and all but the last preserve their input
columns. The first stage drops null and empty texts, and the third removes duplicate rows; if such
rows are passed to a later stage, they are handled as its operator documents. Empty input produces
empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from rosterbridge.llm import bpe
from rosterbridge.llm.contamination import drop_contaminated
from rosterbridge.llm.language import fit_language_model, filter_by_language
from rosterbridge.llm.line_chunks import drop_repeated_chunks
from rosterbridge.llm.near_copies import drop_near_duplicates
from rosterbridge.llm.queries import WORD_TOKENIZER, read_documents, read_table
from rosterbridge.llm.vocabulary import resolve_tokenizer_path
from rosterbridge.session import build_session
from rosterbridge.sinks.scratch import materialize, release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not mainly in one labelled language."""
    return filter_by_language(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, and drop any documents left blank."""
    deduped_df = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``n_tokens``, ``packed_ids`` and a SHA-256 of the decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path)
    return decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the folder's documents, materializing each as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
