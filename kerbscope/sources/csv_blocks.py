"""Split one block of a CSV file into records, reading a few megabytes at a time.

A line belongs to the block in which it starts. It continues a multiline record if an odd number of
quotes precedes it in the file, which cannot be determined from the block's own bytes. Each block is
therefore scanned first for both quote states, then read once its initial state is known.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_FILE = 2**62

# Start with a small read size, since finding the header only needs the first line.
_FIRST_READ = 1 << 16
_LARGEST_READ = 1 << 22

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
_MAY_PRECEDE_QUOTE = np.isin(np.arange(256), list(b',"\n'))
_MAY_FOLLOW_QUOTE = np.isin(np.arange(256), list(b',"\r\n'))


class BlockScan(NamedTuple):
    """A block's quote parity, and how many records start in it for each initial quote state."""

    flips: int
    begun_if_closed: int
    begun_if_open: int


class _Lines(NamedTuple):
    text: bytes
    ends: np.ndarray
    has_text: np.ndarray
    open_before: np.ndarray
    open_after: np.ndarray


def survey(stream: BinaryIO, start: int, stop: int) -> BlockScan:
    """Scan a block for its quote parity and record counts, without retaining its text."""
    quote_parity = False
    record_counts = np.zeros(2, dtype=np.int64)
    for lines in _read_lines(stream, start, stop, is_open=False):
        record_counts += np.bincount(lines.open_before[lines.has_text], minlength=2)
        quote_parity = lines.open_after[-1]
    return BlockScan(int(quote_parity), *record_counts.tolist())


def first_record(stream: BinaryIO) -> bytes | None:
    """Return the header record, or None if the file is blank or its first quote is never closed."""
    line_batches = _read_lines(stream, 0, END_OF_FILE, is_open=False)
    if not any((lines.has_text & ~lines.open_after).any() for lines in line_batches):
        return None
    return next(read_records(stream, 0, is_open=False, count=1))[0].as_py()


def read_records(
    stream: BinaryIO, start: int, is_open: bool, count: int
) -> Iterator[pa.Array]:
    """Yield batches of the first ``count`` records that begin at or after ``start``.

    Trailing line feeds are stripped. The last record may extend arbitrarily far past its block, so
    the caller must ensure that every record terminates, to avoid buffering text needlessly.
    """
    in_previous_record, pending_chunks = is_open, []
    for lines in _read_lines(stream, start, END_OF_FILE, is_open):
        offsets = lines.ends[~lines.open_after]
        if not in_previous_record:
            offsets = np.append(-sum(map(len, pending_chunks)), offsets)
        if len(offsets) > 1:
            text = b"".join([*pending_chunks, lines.text])
            records = _non_blank_records(text, offsets + len(text) - len(lines.text))[
                :count
            ]
            if len(records):
                yield records
            count, pending_chunks = count - len(records), []
            if count == 0:
                return
        if len(offsets):
            in_previous_record = False
            pending_chunks.append(lines.text[max(offsets[-1], 0) :])
    raise ValueError("An export was changed while it was being read.")


def _non_blank_records(text: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)]
    records = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    records = pc.binary_slice(records, 0, -1).cast(pa.binary())
    return records.filter(pc.invert(pc.is_in(records, pa.array([b"", b"\r"]))))


def _read_lines(
    stream: BinaryIO, start: int, stop: int, is_open: bool
) -> Iterator[_Lines]:
    """Yield batches of complete, newline-terminated lines that begin in ``[start, stop)``."""
    stream.seek(max(start - 1, 0))
    offset = start - 1 + len(stream.readline(stop - start + 1)) if start else 0
    read_size = _FIRST_READ
    while offset < stop and (chunk := stream.read(min(read_size, stop - offset))):
        if not chunk.endswith(b"\n"):
            chunk += stream.readline()
        text = chunk if offset else chunk.removeprefix(BOM_UTF8)
        lines = _parse_lines(text if text.endswith(b"\n") else text + b"\n", is_open)
        yield lines
        offset = offset + len(chunk)
        read_size = min(4 * read_size, _LARGEST_READ)
        is_open = lines.open_after[-1]


def _parse_lines(text: bytes, is_open: bool) -> _Lines:
    data = np.frombuffer(text, np.uint8)
    line_ends = np.flatnonzero(data == _LINE_FEED) + 1
    quote_offsets = np.flatnonzero(data == _QUOTE)

    def has_odd_count_per_line(offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(offsets, line_ends), prepend=0) % 2 == 1

    # A stray quote in the middle of a field, as in 5" gap, does not change the quote state.
    at_field_boundary = (
        _MAY_PRECEDE_QUOTE[data[quote_offsets - 1]]
        | _MAY_FOLLOW_QUOTE[data[quote_offsets + 1]]
    )
    toggles_state = has_odd_count_per_line(quote_offsets) & ~has_odd_count_per_line(
        quote_offsets[~at_field_boundary]
    )
    open_after = np.logical_xor.accumulate(toggles_state) ^ is_open
    has_text = np.diff(line_ends, prepend=0) > 1 + (data[line_ends - 2] == _RETURN)
    return _Lines(text, line_ends, has_text, open_after ^ toggles_state, open_after)
