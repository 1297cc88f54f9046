"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary join.

Spark splits the texts into words and counts them, so each distinct word is tokenized only once.
The token ids are then joined back to the word positions. Word frequencies are heavily skewed, so
the join is split in two: a bounded number of the most common words is broadcast, and only
occurrences of the remaining words are shuffled. In between, each text is stored dictionary-encoded,
with the rank of each common word in about two bytes and a placeholder for each rare word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    when,
)
from tokenizers.decoders import Decoder

from rosterbridge.functions.columns import fill_null
from rosterbridge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    concat_ranges,
)
from rosterbridge.llm.documents import (
    internal_column_names,
    restore_columns,
    add_working_columns,
    text_or_empty,
)
from rosterbridge.llm.vocabulary import (
    ignores_whitespace,
    read_tokenizer_json,
    broadcast_tokenizer_json,
    tokenizer_of,
)
from rosterbridge.llm.word_ids import word_encoder_of
from rosterbridge.llm.workers import apply_arrow_udf, map_partitions, iter_slices
from rosterbridge.operators.joins import lookup
from rosterbridge.sinks.scratch import materialize, release

# Together these limit the common-word broadcast to about 40 MB for typical text.
MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 32
# The vocabulary is broadcast, so its size is capped.
MAX_PIECES = 1 << 21

_RARE_WORD_CODE = 0
# Dictionary encoding hashes the common words once per slice. Expanding to ids grows the data 10x.
_OUTLINE_SLICE_BYTES = 8 << 20
_FILL_SLICE_BYTES = 1 << 17
_DECODE_BATCH_BYTES = 1 << 19


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode varints (7 data bits and a high continuation bit); return the bytes and offsets."""
    sizes = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >> shift > 0
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    for byte_idx in range(sizes.max(initial=0)):
        has_byte = sizes > byte_idx
        data[offsets[:-1][has_byte] + byte_idx] = (
            values[has_byte] >> 7 * byte_idx
        ) & 0x7F | 0x80
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def _from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints; return the values and their starting byte offsets."""
    sizes = np.diff(np.flatnonzero(data < 0x80), prepend=-1)
    starts = lengths_to_offsets(sizes)[:-1]
    return np.add.reduceat((data & 0x7F) << 7 * concat_ranges(0, sizes), starts), starts


def _pack_word_ids(word_ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each word's ids as ``id + 1`` varints, zero-terminated so words can be concatenated."""
    offsets = word_ids.offsets.to_numpy()
    data, byte_offsets = _to_varints(
        np.insert(word_ids.values.to_numpy() + 1, offsets[1:], 0)
    )
    return to_binary_array(byte_offsets[offsets + np.arange(len(offsets))], data)


def _unpack_word_ids(packed: pa.BinaryArray) -> pa.ListArray:
    """Unpack concatenated ``_pack_word_ids`` output into one list of token ids per word."""
    values, _ = _from_varints(flatten_bytes(packed)[0])
    lengths = np.diff(np.flatnonzero(values == 0), prepend=-1) - 1
    return to_list_array(
        lengths_to_offsets(lengths), (values[values > 0] - 1).astype(np.int32)
    )


def _split_words() -> Column:
    return split(text_or_empty(), r"[\x20\x09-\x0D]+")


def _build_word_table(docs: DataFrame, tokenizer_json: Broadcast) -> DataFrame:
    """Return ``(word, tier, ids)`` per distinct word. Only short words are tiered by frequency."""
    ids = apply_arrow_udf(
        docs.sparkSession,
        col("word"),
        lambda words: _pack_word_ids(
            word_encoder_of(tokenizer_json.value).encode(words)
        ),
        "binary",
    )
    is_short = octet_length("word") <= MAX_COMMON_WORD_BYTES
    tier = when(is_short, floor(4 * log2("count"))).otherwise(0).cast("int")
    counts = docs.select(explode(_split_words()).alias("word")).groupBy("word").count()
    return counts.select("word", tier.alias("tier"), ids.alias("ids"))


def _highest_rare_tier(word_table: DataFrame, max_common_words: int) -> int:
    """Return the lowest tier that has at most ``max_common_words`` words in higher tiers."""
    cumulative_count = 0
    for tier, word_count in sorted(
        word_table.groupBy("tier").count().collect(), reverse=True
    ):
        cumulative_count += word_count
        if cumulative_count > max_common_words:
            return tier
    return 0


def _encode_common_words(
    common_words: Broadcast, texts: pa.ListArray
) -> pa.StructArray:
    """Encode each word list as ``codes`` (1-based ranks or placeholders) and its ``rare`` words."""
    words = texts.flatten()
    offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
    codes = pc.index_in(words, common_words.value).fill_null(-1).to_numpy() + 1
    data, byte_offsets = _to_varints(codes)
    rare_indices = np.flatnonzero(codes == _RARE_WORD_CODE)
    rare_words = to_list_array(
        np.searchsorted(rare_indices, offsets), words.take(rare_indices)
    )
    return pa.StructArray.from_arrays(
        [to_binary_array(byte_offsets[offsets], data), rare_words], ["codes", "rare"]
    )


def _fill_rare_word_ids(
    common_ids: Broadcast, outlines: pa.StructArray
) -> pa.StructArray:
    """Expand dictionary-encoded texts to token ids, reading rare-word ids from ``fillings``."""
    data, byte_offsets = flatten_bytes(outlines.field("codes"))
    codes, starts = _from_varints(data)
    is_rare = codes == _RARE_WORD_CODE
    common = common_ids.value.take(codes[~is_rare] - 1)
    combined = pa.concat_arrays(
        [common, _unpack_word_ids(outlines.field("fillings").drop_null())]
    )
    word_ids = combined.take(
        np.where(is_rare, len(common) + is_rare.cumsum(), (~is_rare).cumsum()) - 1
    )

    offsets = word_ids.offsets.to_numpy()[np.searchsorted(starts, byte_offsets)]
    packed = to_binary_array(offsets, word_ids.values.to_numpy().astype("<u4"))
    return pa.StructArray.from_arrays(
        [to_list_array(offsets, word_ids.values), packed], ["ids", "packed"]
    )


def encode(
    docs: DataFrame, tokenizer_path: str, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``n_tokens``, ``ids`` and ``packed_ids``.

    The ids match the tokenizer's output for the full text, without added special tokens,
    truncation or padding; ``packed_ids`` stores them as little-endian unsigned 32-bit integers.
    The tokenizer must ignore whitespace. Null or empty text yields no ids. Rows are encoded
    independently, so null or duplicate document ids have no effect. See ``documents`` for how extra
    columns and empty tables are handled. ``max_common_words`` does not affect the result.
    """
    spark = docs.sparkSession
    tokenizer_json = broadcast_tokenizer_json(spark, tokenizer_path)
    if not ignores_whitespace(tokenizer_of(tokenizer_json.value)):
        raise ValueError(
            f"{tokenizer_path} encodes white space, and so cannot go word by word"
        )

    word_table = materialize(_build_word_table(docs, tokenizer_json))
    is_common = col("tier") > _highest_rare_tier(word_table, max_common_words)
    common_table = (
        word_table.filter(is_common).toArrow().sort_by([("tier", "descending")])
    )
    common_words = spark.sparkContext.broadcast(common_table["word"].combine_chunks())
    id_slices = [pa.array([], pa.binary()), *iter_slices(common_table["ids"].chunks)]
    common_ids = spark.sparkContext.broadcast(
        pa.concat_arrays(list(map(_unpack_word_ids, id_slices)))
    )

    kernel = partial(_encode_common_words, common_words)
    data_type = "codes binary, rare array<string>"
    word_codes = apply_arrow_udf(
        spark, _split_words(), kernel, data_type, _OUTLINE_SLICE_BYTES
    )
    dict_encoded_docs = materialize(
        add_working_columns(docs, outline=word_codes)
        .select(*internal_column_names(docs, but="text"), "outline.*")
        .withColumn("row", monotonically_increasing_id())
    )
    common_words.destroy()

    rare_words = dict_encoded_docs.select(
        "row", posexplode("rare").alias("position", "word")
    )
    rare_ids = materialize(
        lookup(rare_words, word_table.filter(~is_common), ["word"]).drop("word", "tier")
    )
    release(word_table)
    ordered_ids = sort_array(collect_list(struct("position", "ids"))).ids
    concatenated_ids = array_join(ordered_ids.cast("array<string>"), "").cast("binary")
    rare_ids_by_row = materialize(
        rare_ids.repartition("row")
        .groupBy("row")
        .agg(concatenated_ids.alias("fillings"))
    )
    release(rare_ids)

    kernel = partial(_fill_rare_word_ids, common_ids)
    data_type = "ids array<int>, packed binary"
    encoded = apply_arrow_udf(
        spark, struct("codes", "fillings"), kernel, data_type, _FILL_SLICE_BYTES
    )
    return restore_columns(
        dict_encoded_docs.join(rare_ids_by_row, "row", "left").withColumn(
            "encoded", encoded
        ),
        docs,
        text=None,
        n_tokens=size("encoded.ids").cast("long"),
        ids="encoded.ids",
        packed_ids="encoded.packed",
    )


def _align_batches_to_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the joined ids so that no source ``row`` is split across batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        split_idx = (
            pc.index(batch["row"].is_valid(), True).as_py()
            if buffered_bytes > _DECODE_BATCH_BYTES
            else -1
        )
        if split_idx >= 0:
            yield pa.concat_batches([*buffer, batch[:split_idx]])
            buffer = []
            buffered_bytes = 0
            batch = batch[split_idx:]
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_joined_batch(
    decoder: Decoder | None, joined: pa.RecordBatch
) -> pa.RecordBatch:
    """Decode each row's text from the tokens joined to its distinct ids."""
    rows = joined["row"].drop_null()
    ids = rows.field("ids").flatten()
    lengths = rows.field("ids").value_lengths().fill_null(0)
    indices = pc.index_in(ids, joined["id"])
    if indices.null_count:
        raise RuntimeError("The join with the pieces did not keep a row's ids together")
    tokens = joined["piece"].take(indices)
    offsets = lengths_to_offsets(lengths.to_numpy())
    if tokens.null_count:
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    tokens = to_list_array(offsets, tokens.drop_null())
    if decoder:
        texts = pa.array(map(decoder.decode, tokens.to_pylist()), pa.string())
    else:
        texts = pc.binary_join(tokens, " ")
    return pa.record_batch({"row": rows, "decoded": texts})


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token ids to text, replacing ``ids`` with ``decoded``.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped, and a null or empty list
    yields an empty string. Each row's distinct ids are broadcast-joined with the vocabulary, so
    a row's tokens stay contiguous and can be reassembled without a shuffle.
    """
    spark = encoded.sparkSession
    tokenizer = tokenizer_of(read_tokenizer_json(spark, tokenizer_path))
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    if len(vocabulary) > MAX_PIECES:
        raise ValueError(f"{tokenizer_path} has more than {MAX_PIECES} pieces")
    id_to_token = {token_id: token for token, token_id in vocabulary.items()}
    vocab_table = pa.table(
        {"id": pa.array(id_to_token, pa.int32()), "piece": list(id_to_token.values())}
    )

    row_columns = [*internal_column_names(encoded, but="ids"), "ids"]
    row = when(fill_null("place", 0) == 0, struct(*row_columns))
    joined = (
        add_working_columns(encoded, ids=col("ids"))
        .select(
            *row_columns, posexplode_outer(array_distinct("ids")).alias("place", "id")
        )
        .join(broadcast(spark.createDataFrame(vocab_table)), "id", "left")
        .select(row.alias("row"), "id", "piece")
    )
    kernel = partial(_decode_joined_batch, tokenizer.decoder)
    decoded = map_partitions(
        joined,
        lambda batches: map(kernel, _align_batches_to_rows(batches)),
        joined.select("row", col("piece").alias("decoded")).schema,
    )
    return restore_columns(
        decoded.select("row.*", "decoded"), encoded, ids=None, decoded="decoded"
    )
