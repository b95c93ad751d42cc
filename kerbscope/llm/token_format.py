"""A random-access file format for bit-packed token ids.

The ids of all documents form one stream, split into blocks of a fixed number of ids. Every id has
the same bit width, least significant bit first, and blocks are padded to a multiple of 64 ids. The
blocks are followed by a block index of byte offsets and checksums, a document index, and a
fixed-size trailer. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

_MAGIC = b"KSTOKEN1"
# Bits per id, ids per block, block count, document count, index offset, index checksum, magic.
_TRAILER = "<IIQQQI8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("lacks_id", "?")])


def bits_per_token(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids at ``bits`` bits each. Every 64 ids fill ``bits`` words with the same layout."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit {bits} bits.")
    lanes = np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype("<u8", order="C")
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] = values >> (64 - shift)
    return np.ascontiguousarray(words.T).tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack the output of ``pack_bits``, including its trailing padding."""
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, bits).T)
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values
    return lanes.T.ravel() & ((1 << bits) - 1)


class TokenFileWriter:
    """Streaming writer for a token file. The file is incomplete until ``finish`` is called."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_size: int) -> None:
        self._stream = stream
        self._bits = bits
        self._block_ids = block_size
        self._waiting = np.empty(0, "<u4")
        self._blocks: list[tuple[int, int, int]] = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given as a ragged array of token ids and offsets."""
        entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0)
        entries["lacks_id"] = doc_ids.is_null()
        entries["end"] = self.n_tokens + offsets[1:]
        self._documents.append(entries)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the trailer."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        indexes = np.array(self._blocks, _BLOCK_DTYPE).tobytes() + documents.tobytes()
        sizes = self._bits, self._block_ids, len(self._blocks), len(documents)
        trailer = struct.pack(
            _TRAILER, *sizes, self._stream.tell(), zlib.crc32(indexes), _MAGIC
        )
        self._stream.write(indexes + trailer)

    def _write_block(self) -> None:
        ids, self._waiting = np.split(self._waiting, [self._block_ids])
        data = pack_bits(ids, self._bits)
        self._blocks.append((self._stream.tell(), len(data), zlib.crc32(data)))
        self._stream.write(data)


class TokenFile:
    """Random-access reader for a finished file. Document ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer = file.read_at(_TRAILER_BYTES, max(0, file.size() - _TRAILER_BYTES))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        fields = struct.unpack(_TRAILER, trailer)
        self.bits, self._block_ids, num_blocks, num_docs, offset, crc32, _ = fields
        block_index_size = num_blocks * _BLOCK_DTYPE.itemsize
        indexes = self._read(
            offset, block_index_size + num_docs * _DOCUMENT_DTYPE.itemsize, crc32
        )
        self._blocks = np.frombuffer(indexes[:block_index_size], _BLOCK_DTYPE)
        entries = np.frombuffer(indexes[block_index_size:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["lacks_id"].copy()
        )
        self.bounds = np.concatenate([[0], entries["end"]])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"The file has {self.bounds[-1]} ids, not {start} to {stop}."
            )
        first_block, offset = divmod(start, self._block_ids)
        entries = self._blocks[first_block : -(-stop // self._block_ids)].tolist()
        blocks = [unpack_bits(self._read(*entry), self.bits) for entry in entries]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            offset : offset + stop - start
        ]

    def _read(self, offset: int, size: int, crc32: int) -> bytes:
        data = self._file.read_at(size, offset)
        if zlib.crc32(data) != crc32:
            raise ValueError(
                f"The token file is damaged in bytes {offset} to {offset + size}."
            )
        return data
