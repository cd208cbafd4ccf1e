"""Bit-packed token ID file format that uses the minimum bit width required by the vocabulary.

    blocks           up to `block_ids` token IDs each, `width` bits per ID, least significant bit first
    block offsets    int64 per block plus an end offset: the block's byte offset in the file
    block checksums  int64 per block: the CRC-32 of the block's bytes
    doc offsets      int64 per document plus an end offset: the document's token offset in the file
    doc IDs          int64 per document with a non-null ID, ascending; documents with null IDs come last
    footer           magic, width, block_ids, and the block, document and doc ID counts

All integers are little-endian. Readers only need to load the index and the blocks containing the requested tokens.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import lengths_to_offsets

MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<8s5q")


def pack_bits(token_ids: np.ndarray, width: int) -> bytes:
    """Bit-pack token IDs, which must be less than 2 ** `width`.

    Each group of 64 IDs fills exactly `width` 64-bit words, so shifts are vectorized across groups, one lane at a time.
    """
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_idx, bit_offset = divmod(lane * width, 64)
        words[word_idx] |= values << np.uint64(bit_offset)
        if bit_offset + width > 64:
            words[word_idx + 1] |= values >> np.uint64(64 - bit_offset)
    return words.T.tobytes()[: -(-len(token_ids) * width // 8)]


def unpack_bits(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token IDs at positions [start, stop), reading each from the 64-bit word starting at its first byte."""
    words = np.ndarray(len(packed), "<u8", packed + bytes(7), strides=(1,))
    bit_offsets = np.arange(start * width, stop * width, width)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)).astype(
        np.uint32
    ) & np.uint32((1 << width) - 1)


class TokenFileWriter:
    """Writes tokenized documents to an open stream. Documents must be appended in ascending ID order."""

    def __init__(self, stream: BinaryIO, width: int, block_ids: int) -> None:
        if not 1 <= width <= 32:
            raise ValueError("ids take between 1 and 32 bits")
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._block_sizes: list[int] = []
        self._block_checks: list[int] = []
        self._doc_sizes = [np.empty(0, np.int64)]
        self._doc_ids = [np.empty(0, np.int64)]

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        if int(token_ids.max(initial=0)) >> self._width:
            raise ValueError(f"id {token_ids.max()} does not fit in {self._width} bits")
        self._doc_ids.append(doc_ids.drop_null().to_numpy())
        self._doc_sizes.append(np.diff(offsets))
        self._pending = np.concatenate((self._pending, token_ids))
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> int:
        """Flush pending tokens, write the index and footer, and return the total token count."""
        if len(self._pending):
            self._write_block()
        doc_offsets = lengths_to_offsets(np.concatenate(self._doc_sizes))
        doc_ids = np.concatenate(self._doc_ids)
        for section in (
            lengths_to_offsets(np.array(self._block_sizes)),
            self._block_checks,
            doc_offsets,
            doc_ids,
        ):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        counts = len(self._block_sizes), len(doc_offsets) - 1, len(doc_ids)
        self._stream.write(_FOOTER.pack(MAGIC, self._width, self._block_ids, *counts))
        return int(doc_offsets[-1])

    def _write_block(self) -> None:
        block = pack_bits(self._pending[: self._block_ids], self._width)
        self._pending = self._pending[self._block_ids :]
        self._stream.write(block)
        self._block_sizes.append(len(block))
        self._block_checks.append(zlib.crc32(block))


class TokenFile:
    """Random-access reader for an open, seekable token file. Training jobs can use it directly, without Spark."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        index_end = file.seek(0, 2) - _FOOTER.size
        footer = self._read(index_end, _FOOTER.size) if index_end >= 0 else b""
        if not footer.startswith(MAGIC):
            raise ValueError("not a complete token file")
        _, self.width, self._block_ids, num_blocks, num_docs, num_doc_ids = (
            _FOOTER.unpack(footer)
        )
        section_ends = np.cumsum(
            [num_blocks + 1, num_blocks, num_docs + 1, num_doc_ids]
        )
        index = np.frombuffer(
            self._read(index_end - 8 * section_ends[-1], 8 * section_ends[-1]), "<i8"
        )
        self._block_offsets, self._block_checks, self.doc_offsets, self.doc_ids = (
            np.split(index, section_ends[:-1])
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions [start, stop), ignoring document boundaries."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the file holds {self.doc_offsets[-1]} ids")
        chunks = [np.empty(0, np.uint32)]
        for base in range(start - start % self._block_ids, stop, self._block_ids):
            block = self._block(base // self._block_ids)
            chunks.append(
                unpack_bits(
                    block,
                    self.width,
                    max(start - base, 0),
                    min(stop - base, self._block_ids),
                )
            )
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of the first document matching `doc_id`."""
        doc_idx = np.searchsorted(self.doc_ids, doc_id)
        if doc_idx == len(self.doc_ids) or self.doc_ids[doc_idx] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.doc_offsets[doc_idx : doc_idx + 2])

    def _block(self, block_idx: int) -> bytes:
        start, end = self._block_offsets[block_idx : block_idx + 2]
        block = self._read(start, end - start)
        if zlib.crc32(block) != self._block_checks[block_idx]:
            raise ValueError(f"block {block_idx} is damaged")
        return block

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(int(offset))
        return self._file.read(int(size))
