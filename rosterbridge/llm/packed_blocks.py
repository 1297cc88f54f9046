"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, and its file format.

The encoding follows Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block
stores 256 values minus their minimum, at the bit width of a chosen percentile. Values that need
more bits have their upper bits stored in an exception list. All numbers are little-endian.

    block    minimum u32, width u8, exceptions u8, bytes per exception u8
             one 32-byte bit plane for each bit of the width, least significant first
             the position of each exception, u8
             the upper bits of each exception
    file     MAGIC, the blocks (the last one padded with its last value)
             the start offset of each block and the end offset of the last, i64
             for each document: id i64, has-id flag u8, number of tokens i64
             number of blocks i64, number of documents i64, MAGIC
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from rosterbridge.llm.arrays import lengths_to_offsets, concat_ranges

MAGIC = b"PFORIDS1"
BLOCK_SIZE = 256
_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("upper", "u1")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _header_fields(headers: np.ndarray) -> list[np.ndarray]:
    return [headers[name].astype(np.int64) for name in ("width", "exceptions", "upper")]


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode a whole number of blocks and return the bytes and the block boundary offsets."""
    blocks = values.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = max(0, math.ceil(BLOCK_SIZE * percentile / 100) - 1)
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    upper_bits = blocks >> headers["width"][:, None]
    block_indices, positions = np.nonzero(upper_bits)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["upper"] = -(-_bit_length(upper_bits.max(axis=1)) // 8)

    widths, exceptions, upper_bytes = _header_fields(headers)
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + widths * _PLANE_BYTES + exceptions * (1 + upper_bytes)
    )
    data = np.empty(offsets[-1], np.uint8)
    cursors = offsets[:-1, None]
    data[cursors + np.arange(_HEADER_DTYPE.itemsize)] = headers.view(np.uint8).reshape(
        -1, _HEADER_DTYPE.itemsize
    )
    cursors = cursors + _HEADER_DTYPE.itemsize
    for bit in range(widths.max(initial=0)):
        plane = np.packbits(
            blocks & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
        has_plane = widths > bit
        data[cursors[has_plane] + bit * _PLANE_BYTES + np.arange(_PLANE_BYTES)] = plane[
            has_plane
        ]
    cursors = cursors[:, 0] + widths * _PLANE_BYTES
    data[concat_ranges(cursors, exceptions)] = positions
    patches = (
        upper_bits[block_indices, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    byte_mask = np.arange(4) < upper_bytes[block_indices, None]
    data[concat_ranges(cursors + exceptions, exceptions * upper_bytes)] = patches[
        byte_mask
    ]
    return data, offsets


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets."""
    cursors = offsets[:, None]
    headers = data[cursors + np.arange(_HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE)[
        :, 0
    ]
    widths, exceptions, upper_bytes = _header_fields(headers)
    blocks = np.zeros((len(offsets), BLOCK_SIZE), np.uint32)
    cursors = cursors + _HEADER_DTYPE.itemsize
    for bit in range(widths.max(initial=0)):
        plane = data.take(
            cursors + bit * _PLANE_BYTES + np.arange(_PLANE_BYTES), mode="clip"
        )
        plane[widths <= bit] = 0
        blocks |= np.unpackbits(plane, axis=1, bitorder="little") << np.uint32(bit)

    cursors = cursors[:, 0] + widths * _PLANE_BYTES
    block_indices = np.repeat(np.arange(len(offsets)), exceptions)
    patches = np.zeros((len(block_indices), 4), np.uint8)
    byte_mask = np.arange(4) < upper_bytes[block_indices, None]
    patches[byte_mask] = data[
        concat_ranges(cursors + exceptions, exceptions * upper_bytes)
    ]
    upper_bits = patches.view("<u4")[:, 0] << headers["width"][block_indices]
    blocks[block_indices, data[concat_ranges(cursors, exceptions)]] |= upper_bits
    return (blocks + headers["minimum"][:, None]).ravel()


class BlockWriter:
    """Writes documents incrementally, buffering only the indexes and one partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self.n_documents = self.n_tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_ends = [np.array([stream.write(MAGIC)], np.int64)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def _write_whole_blocks(self) -> None:
        flush_size = len(self._waiting) // BLOCK_SIZE * BLOCK_SIZE
        data, offsets = pack(self._waiting[:flush_size], self._percentile)
        self._block_ends.append(self._stream.tell() + offsets[1:])
        self._stream.write(data)
        self._waiting = self._waiting[flush_size:]

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> None:
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = lengths
        self._documents.append(documents)
        self.n_documents += len(documents)
        self.n_tokens += len(tokens)
        self._waiting = np.concatenate([self._waiting, tokens])
        self._write_whole_blocks()

    def finish(self) -> None:
        self._waiting = np.pad(
            self._waiting, (0, -len(self._waiting) % BLOCK_SIZE), mode="edge"
        )
        self._write_whole_blocks()
        offsets = np.concatenate(self._block_ends).astype("<i8")
        trailer = np.array(
            [(len(offsets) - 1, self.n_documents, MAGIC)], _TRAILER_DTYPE
        )
        for section in (offsets, *self._documents, trailer):
            self._stream.write(section.tobytes())


class BlockReader:
    """Reads any range of a file's tokens, decoding only the blocks that contain it."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._unread = file, file.size()
        (trailer,) = self._read_back(_TRAILER_DTYPE, 1)
        if trailer["magic"] != MAGIC:
            raise ValueError("Not a whole file of packed token blocks")
        documents = self._read_back(_DOCUMENT_DTYPE, trailer["documents"])
        self._index = self._read_back(np.dtype("<i8"), trailer["blocks"] + 1)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = lengths_to_offsets(documents["n_tokens"])

    def _read_back(self, dtype: np.dtype, count: int) -> np.ndarray:
        size = int(count) * dtype.itemsize
        self._unread -= size
        return np.frombuffer(self._file.read_at(size, self._unread), dtype)

    def tokens(self, start: int, end: int) -> np.ndarray:
        first_block = start // BLOCK_SIZE
        offsets = self._index[first_block : -(-end // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return unpack(data, offsets[:-1] - offsets[0])[
            start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE
        ]
