"""Binary file format for the token ids of consecutive documents.

All numbers are little-endian. The file layout is:

- Header: magic bytes, tokens per block, document count, frequency table length, index size, and a CRC-32 of the header
  and index.
- Index (zlib-compressed): each document's id, null flag and end token offset; the frequency table shared by all blocks;
  and a checkpoint per block, containing its end byte offset and the CRC-32 of its token ids.
- Blocks: each is an independent interleaved rANS stream.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from starsift.llm import rans

BLOCK_TOKENS = 65_536

_MAGIC = b"SIFTANS1"
_HEADER, _CHECKSUM = "<8sIIIQ", "<I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("end", "<i8")])
_FREQUENCY_DTYPE = np.dtype("<u4")
_CHECKPOINT_DTYPE = np.dtype([("end", "<i8"), ("crc32", "<u4")])
_BLOCKS_PER_BATCH = 64


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated, has invalid magic bytes or fails checksum validation."""


def write_tokens(
    sink: BinaryIO,
    doc_ids: pa.Array,
    token_ids: pa.ListArray,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write documents to ``sink`` as a single token file. At least one document must contain a token."""
    tokens = token_ids.flatten().to_numpy().astype("<i4", copy=False)
    documents = np.empty(len(token_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["end"] = np.cumsum(token_ids.value_lengths().to_numpy())

    blocks = [
        tokens[start : start + block_tokens]
        for start in range(0, len(tokens), block_tokens)
    ]
    n_symbols = int(tokens.max()) + 1
    frequencies = rans.scale_frequencies(
        sum(np.bincount(block, minlength=n_symbols) for block in blocks)
    )
    batches = itertools.batched(blocks, _BLOCKS_PER_BATCH)
    encoded = [
        payload
        for batch in batches
        for payload in rans.encode_blocks(batch, frequencies)
    ]
    checkpoints = np.array(
        list(zip(itertools.accumulate(map(len, encoded)), map(zlib.crc32, blocks))),
        _CHECKPOINT_DTYPE,
    )

    index = zlib.compress(
        documents.tobytes()
        + frequencies.astype(_FREQUENCY_DTYPE).tobytes()
        + checkpoints.tobytes(),
        1,
    )
    header = struct.pack(
        _HEADER, _MAGIC, block_tokens, len(documents), len(frequencies), len(index)
    )
    for part in (
        header,
        struct.pack(_CHECKSUM, zlib.crc32(header + index)),
        index,
        *encoded,
    ):
        sink.write(part)


class TokenFile:
    """Random-access reader for an open token file. All data read is verified against its checksum."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._size = source.seek(0, 2)
        header = self._read(0, struct.calcsize(_HEADER))
        magic, self._block_tokens, n_documents, n_symbols, index_size = struct.unpack(
            _HEADER, header
        )
        if magic != _MAGIC:
            raise CorruptTokenFileError("This is not a token file")
        (checksum,) = struct.unpack(
            _CHECKSUM, self._read(len(header), struct.calcsize(_CHECKSUM))
        )
        index_start = len(header) + struct.calcsize(_CHECKSUM)
        index = self._read(index_start, index_size)
        if zlib.crc32(header + index) != checksum:
            raise CorruptTokenFileError(
                "The header or the index does not match its checksum"
            )
        index = zlib.decompress(index)
        self._documents = np.frombuffer(index, _DOCUMENT_DTYPE, n_documents)
        self._frequencies = np.frombuffer(
            index, _FREQUENCY_DTYPE, n_symbols, self._documents.nbytes
        )
        self._checkpoints = np.frombuffer(
            index,
            _CHECKPOINT_DTYPE,
            offset=self._documents.nbytes + self._frequencies.nbytes,
        )
        self._document_starts = np.append(0, self._documents["end"])
        self._block_starts = (
            index_start + index_size + np.append(0, self._checkpoints["end"])
        )

    def documents(
        self, start: int, end: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Read the documents whose starting token offset is in ``[start, end)``.

        Returns their ``doc_id`` values, their start offsets followed by the last document's end offset, and their
        concatenated token ids.
        """
        low, high = np.searchsorted(self._document_starts[:-1], [start, end])
        entries = self._documents[low:high]
        offsets = self._document_starts[low : high + 1]
        doc_ids = pa.array(
            entries["doc_id"].copy(), pa.int64(), mask=entries["is_null"].copy()
        )
        return doc_ids, offsets, self.tokens(int(offsets[0]), int(offsets[-1]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, reading only the blocks that contain them."""
        if start == end:
            return np.empty(0, "<u4")
        block_ids = range(start // self._block_tokens, -(-end // self._block_tokens))
        blocks = [
            block
            for batch in itertools.batched(block_ids, _BLOCKS_PER_BATCH)
            for block in self._decode(batch)
        ]
        base_offset = block_ids[0] * self._block_tokens
        return np.concatenate(blocks)[start - base_offset : end - base_offset]

    def _decode(self, block_ids: tuple[int, ...]) -> list[np.ndarray]:
        offsets = self._block_starts.tolist()
        n_tokens = int(self._document_starts[-1])
        encoded = [
            self._read(offsets[block_id], offsets[block_id + 1] - offsets[block_id])
            for block_id in block_ids
        ]
        lengths = [
            min(self._block_tokens, n_tokens - block_id * self._block_tokens)
            for block_id in block_ids
        ]
        blocks = rans.decode_blocks(encoded, lengths, self._frequencies)
        for block_id, block in zip(block_ids, blocks):
            if zlib.crc32(block) != self._checkpoints["crc32"][block_id]:
                raise CorruptTokenFileError(
                    f"Block {block_id} does not match its checksum"
                )
        return blocks

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size > self._size:
            raise CorruptTokenFileError("The file ends too early")
        self._source.seek(offset)
        return self._source.read(size)
