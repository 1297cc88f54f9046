"""Read and write a tokenized corpus as binary files of packed blocks, sorted by ``doc_id``.

Documents are range-partitioned by ID, and each task streams its partition to files in the
``packed_blocks`` format. Every task attempt uses unique file names, and the manifest, written last,
lists only the files of successful attempts. A lost executor therefore leaves at worst an orphan
file that is never read. Tasks access the folder via Arrow's file systems: local, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rosterbridge.errors import JobError
from rosterbridge.llm.arrays import (
    EncodedWords,
    to_binary_array,
    flatten_bytes,
    run_start_mask,
)
from rosterbridge.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    select_aliased,
    text_or_empty,
)
from rosterbridge.llm.packed_blocks import BlockReader, BlockWriter
from rosterbridge.llm.vocabulary import (
    ignores_whitespace,
    encode_texts,
    broadcast_tokenizer_json,
    tokenizer_of,
)
from rosterbridge.llm.word_ids import word_encoder_of
from rosterbridge.llm.workers import resolve_file_system, map_partitions, iter_slices
from rosterbridge.sinks.location import Location
from rosterbridge.sinks.scratch import materialize, release

MANIFEST = "manifest"
# Per-worker token ID cache limits: maximum words and maximum bytes per word (about 150 MB in all).
_REMEMBERED_WORDS = 1 << 20
_REMEMBERED_WORD_BYTES = 32
_SLICE_BYTES = 2 << 20
_TOKENS_PER_READ = 1 << 18


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    return to_binary_array(ids.offsets.to_numpy(), ids.values.to_numpy())


class _Encoder:
    """Encodes texts, word by word if the tokenizer allows, caching the first words seen."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer_of(definition)
        self._word_encoder = word_encoder_of(definition)
        self._by_word = ignores_whitespace(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def _packed_words(self, words: EncodedWords) -> pa.BinaryArray:
        keys = words.spellings()
        cached_ids = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        uncached_words = words.distinct.filter(is_miss)
        new_ids = _pack_ids(self._word_encoder.encode(uncached_words))

        cacheable = (
            pc.binary_length(uncached_words).to_numpy() <= _REMEMBERED_WORD_BYTES
        )
        entries = zip(
            keys[is_miss][cacheable], new_ids.to_numpy(zero_copy_only=False)[cacheable]
        )
        self._known.update(islice(entries, _REMEMBERED_WORDS - len(self._known)))
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        if self._by_word:
            words = EncodedWords.of(texts)
            data, offsets = flatten_bytes(self._packed_words(words).take(words.codes))
            offsets = offsets[words.bounds]
        else:
            data, offsets = flatten_bytes(
                _pack_ids(encode_texts(self._tokenizer, texts.to_pylist()))
            )
        return data.view(np.uint32), offsets // 4


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


@dataclass(frozen=True)
class _RangeWriter:
    folder: str
    definition: Broadcast
    end_id: int
    percentile: float
    file_tokens: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one sorted partition of documents and yield a metadata row per output file."""
        fs, path = resolve_file_system(self.folder)
        part = TaskContext.get().partitionId()
        slices = iter_slices(batches, _SLICE_BYTES)
        for file_index, first_slice in enumerate(slices):
            name = f"tokens-{part:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.pfor"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{name}") as stream:
                writer = BlockWriter(stream, self.percentile)
                for docs in chain([first_slice], slices):
                    ids, offsets = _get_encoder(self.definition.value).encode(
                        docs["text"]
                    )
                    terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                    writer.add(docs["doc_id"], np.diff(offsets) + 1, terminated_ids)
                    if writer.n_tokens >= self.file_tokens:
                        break
                writer.finish()
            stats = {"n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]}
            yield pa.record_batch(
                {"part": [part], "serial": [file_index], "file": [name], **stats}
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token IDs and a manifest to ``folder``.

    Blocks are packed at the bit width that fits ``percentile`` percent of their values. A file is
    closed once it reaches ``file_tokens`` tokens. Every row is written, including duplicates, and a
    null or empty text is written as ``end_id`` alone. See ``documents`` for the sort order of ties
    and null document IDs. Other columns are ignored. An empty table produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if (target / MANIFEST).exists():
        raise JobError(f"{folder} holds token files already")
    texts = select_aliased(
        docs, **document_key(), doc_id=col("doc_id").cast("long"), text=text_or_empty()
    )
    # Rows with equal keys are interchangeable, so salt them with the source partition ID to let
    # them span range partitions.
    df = texts.withColumn("origin", spark_partition_id())
    df = df.repartitionByRange(*DOCUMENT_KEY, "origin").sortWithinPartitions(
        *DOCUMENT_KEY
    )
    definition = broadcast_tokenizer_json(spark, tokenizer_path)
    written_files = map_partitions(
        df.select("doc_id", "text"),
        _RangeWriter(target.qualified, definition, end_id, percentile, file_tokens),
        "part long, serial long, file string, n_documents long, n_tokens long",
    )
    written_files = materialize(written_files)
    start_offset = F.sum("n_tokens").over(Window.orderBy("part", "serial")) - col(
        "n_tokens"
    )
    manifest = written_files.select(
        "file", start_offset.alias("start"), "n_documents", "n_tokens"
    )
    manifest.write.parquet((target / MANIFEST).uri)
    release(written_files)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            reader = BlockReader(file)
            batch_starts = np.flatnonzero(
                run_start_mask(reader.bounds[:-1] // _TOKENS_PER_READ)
            )
            for start, end in pairwise([*batch_starts, len(reader.doc_ids)]):
                offsets = reader.bounds[start : end + 1]
                tokens = reader.tokens(offsets[0], offsets[-1]).astype(
                    "<u4", copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "packed_ids": to_binary_array(offsets - offsets[0], tokens),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, packed_ids)`` for each document stored in ``folder``.

    ``start`` is the document's token offset in the corpus. ``packed_ids`` holds the token IDs,
    including the end ID, as little-endian unsigned 32-bit integers.
    """
    source = Location(spark, folder)
    manifest = spark.read.parquet((source / MANIFEST).uri).select("file", "start")
    return map_partitions(
        manifest.repartition(max(1, manifest.count())),
        partial(_read_files, source.qualified),
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )
