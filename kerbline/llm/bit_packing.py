"""Bit-packed file format for token IDs, using the minimum bit width for the vocabulary.

All numbers are little-endian, and IDs are packed least significant bit first::

    blocks            packed IDs; each block holds whole documents, padded to a multiple of 8 IDs
    block_offsets     int64 per block, plus the end: starting byte offset
    block_starts      int64 per block, plus the end: starting token offset
    document_starts   int64 per document, plus the end: starting token offset
    doc_ids           int64 per non-null doc_id, ascending; documents without one come first
    trailer           int64 bit width and counts of blocks, documents and doc_ids; then magic bytes

Eight n-bit IDs take exactly n bytes, so any ID's byte offset can be computed from its block's.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from kerbline.llm.batches import lengths_to_offsets
from kerbline.llm.tokens import ID_TYPE

_MAGIC = b"TOKBITS1"
_TRAILER = "<4q8s"
_GROUP = 8


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every token ID in the vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the IDs into ``bits`` bits each, zero-padded to a multiple of eight IDs."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"id {ids.max()} does not fit {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP)).reshape(-1, _GROUP)
    packed = np.zeros((bits, len(groups)), np.uint8)
    for lane in range(_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return np.ascontiguousarray(packed.T).tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of ``pack_ids``, including its padding."""
    num_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((num_groups, _GROUP), ID_TYPE)
    for lane in range(_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(
            num_groups, "<u8", padded, offset=byte_offset, strides=(bits,)
        )
        ids[:, lane] = words >> shift & (1 << bits) - 1
    return ids.ravel()


class TokenWriter:
    """Writes a token file block by block, keeping only its index in memory."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream, self._bits = stream, bits
        self._block_offsets, self._block_starts = [0], [0]
        self._sizes = [np.empty(0, np.int64)]
        self._doc_ids = [np.empty(0, np.int64)]

    @property
    def n_tokens(self) -> int:
        """The number of tokens written so far."""
        return self._block_starts[-1]

    def add_block(
        self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, which must be non-empty and sorted by ``doc_ids`` with nulls first."""
        packed = pack_ids(ids, self._bits)
        self._stream.write(packed)
        self._block_offsets.append(self._block_offsets[-1] + len(packed))
        self._block_starts.append(self.n_tokens + len(ids))
        self._sizes.append(np.diff(offsets))
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())

    def finish(self) -> np.ndarray:
        """Write the index and trailer, and return the indexed ``doc_ids``."""
        sizes = np.concatenate(self._sizes)
        doc_ids = np.concatenate(self._doc_ids)
        index = [
            self._block_offsets,
            self._block_starts,
            lengths_to_offsets(sizes),
            doc_ids,
        ]
        counts = len(self._block_starts) - 1, len(sizes), len(doc_ids)
        self._stream.write(np.concatenate(index).astype("<i8").tobytes())
        self._stream.write(struct.pack(_TRAILER, self._bits, *counts, _MAGIC))
        return doc_ids


class TokenReader:
    """Random-access token file reader. It needs no Spark session, so a training loop can use it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_size = struct.calcsize(_TRAILER)
        index_end = stream.seek(0, 2) - trailer_size
        if index_end < 0 or not (
            trailer := self._read(index_end, trailer_size)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, num_blocks, num_docs, num_doc_ids, _ = struct.unpack(
            _TRAILER, trailer
        )
        *ends, size = np.cumsum(
            [num_blocks + 1, num_blocks + 1, num_docs + 1, num_doc_ids]
        ).tolist()
        index = np.split(
            np.frombuffer(self._read(index_end - 8 * size, 8 * size), "<i8"), ends
        )
        (
            self._block_offsets,
            self._block_starts,
            self._document_starts,
            self._doc_ids,
        ) = index
        self._unnamed = num_docs - num_doc_ids

    def __len__(self) -> int:
        return int(self._block_starts[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``, reading only the bytes needed."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"ids {start} to {stop} are not within the file's {len(self)}"
            )
        chunks = [np.empty(0, ID_TYPE)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, side="right") - 1
            count = int(min(stop, self._block_starts[block + 1]) - start)
            group, lane = divmod(int(start - self._block_starts[block]), _GROUP)
            num_bytes = -(-(lane + count) // _GROUP) * self.bits
            packed = self._read(
                int(self._block_offsets[block]) + group * self.bits, num_bytes
            )
            chunks.append(unpack_ids(packed, self.bits)[lane : lane + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of the first document with this ``doc_id``."""
        position = np.searchsorted(self._doc_ids, doc_id)
        if position == len(self._doc_ids) or self._doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self._document_starts[self._unnamed + position :][:2])

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's document IDs, token IDs and file-relative document offsets."""
        doc_ids = pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(self._doc_ids)]
        )
        for start, end in pairwise(
            np.searchsorted(self._document_starts, self._block_starts)
        ):
            offsets = self._document_starts[start : end + 1]
            yield doc_ids[start:end], self.ids(offsets[0], offsets[-1]), offsets

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
