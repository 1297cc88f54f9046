from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rosterbridge.errors import JobError
from rosterbridge.llm.packed_blocks import (
    BLOCK_SIZE,
    BlockReader,
    BlockWriter,
    pack,
    unpack,
)
from rosterbridge.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rosterbridge.llm.token_files import read_token_files, write_token_files
from rosterbridge.llm.vocabulary import resolve_tokenizer_path
from tests.llm import plain
from tests.support import rows


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 1 << bits, BLOCK_SIZE) for bits in range(33)]
    blocks += [block >> rng.integers(0, 32, BLOCK_SIZE) for block in blocks]
    values = np.concatenate([*blocks, np.full(BLOCK_SIZE, 2**32 - 1)])
    data, offsets = pack(values, percentile)
    assert np.array_equal(unpack(data, offsets[:-1]), values)


def test_outliers_do_not_increase_block_bit_width():
    values = 40_000 + np.arange(BLOCK_SIZE) % 8
    values[[3, 200]] += 1 << 10
    data, _ = pack(values)
    header, bit_planes, outlier_positions, high_bits = np.split(
        data, [7, 7 + 3 * 32, -2]
    )
    assert header.tobytes() == (40_000).to_bytes(4, "little") + bytes([3, 2, 1])
    assert bit_planes[::32].tolist() == [0b10101010, 0b11001100, 0b11110000]
    assert (outlier_positions.tolist(), high_bits.tolist()) == ([3, 200], [128, 128])


def test_reader_supports_random_access_and_rejects_truncated_file():
    tokens = np.arange(1000, dtype=np.uint32) ** 2
    stream = pa.BufferOutputStream()
    writer = BlockWriter(stream, 90)
    writer.add(pa.array([7, None]), np.array([1, 99]), tokens[:100])
    writer.add(pa.array([-9]), np.array([900]), tokens[100:])
    writer.finish()
    content = stream.getvalue()

    reader = BlockReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [7, None, -9]
    for start, end in [(0, 1000), (255, 257), (512, 768), (999, 1000)]:
        assert np.array_equal(reader.tokens(start, end), tokens[start:end])
    with pytest.raises(ValueError):
        BlockReader(pa.BufferReader(content[:-5]))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, docs_of, tmp_path, set_conf, name
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [*plain.EDGE_CASE_DOCS, (-3, plain.generate_text("long", 30_000))]
    records += [(n, plain.generate_text(n, n)) for n in range(10, 70)]
    output_dir = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    docs = plain.with_conflicting_columns(docs_of(records))
    write_token_files(docs, str(output_dir), resolve_tokenizer_path(name), end_id=2)
    assert len(list(output_dir.glob("*.pfor"))) > 1
    # Simulate a partial file left behind by a failed task.
    (output_dir / "tokens-000000-0000-lost.pfor").write_bytes(b"half a file")

    actual = rows(
        read_token_files(spark, str(output_dir)),
        "start",
        "n_tokens",
        "doc_id",
        "packed_ids",
    )
    starts, lengths, doc_ids, packed_ids = zip(*actual)
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert plain.in_order(zip(doc_ids, packed_ids)) == plain.in_order(
        (doc_id, plain.pack_ids([*tokenizer.encode(text or "").ids, 2]))
        for doc_id, text in records
    )


def test_rolls_over_to_new_file_at_token_limit(
    spark, docs_of, tmp_path, set_conf, tokenizer_path
):
    settings = {"shuffle.partitions": "1", "execution.arrow.maxRecordsPerBatch": "2"}
    set_conf({f"spark.sql.{name}": value for name, value in settings.items()})
    docs = docs_of([(doc_id, "a b") for doc_id in range(10)])
    write_token_files(docs, str(tmp_path), tokenizer_path, end_id=2, file_tokens=12)
    assert len(list(tmp_path.glob("*.pfor"))) == 3
    result_df = read_token_files(spark, str(tmp_path))
    assert rows(result_df, "doc_id", "start") == [
        (doc_id, 3 * doc_id) for doc_id in range(10)
    ]


def test_writes_empty_table_and_rejects_overwrite(
    spark, docs_of, tmp_path, tokenizer_path
):
    write_token_files(docs_of([]), str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(JobError):
        write_token_files(docs_of([(1, "a")]), str(tmp_path), tokenizer_path, end_id=2)
