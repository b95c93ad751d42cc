"""Streaming decompression of exports, so that nothing is extracted to disk."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from kerbscope.sources.files import open_file


class CorruptArchiveError(ValueError):
    """A compressed export cannot be fully read, or a zip does not contain exactly one file."""


def _open_single_member(stream: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(stream)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise CorruptArchiveError(f"it holds {len(members)} files and not exactly one")
    return archive.open(members[0])


_DECOMPRESSORS = {
    ".zip": _open_single_member,
    ".gz": gzip.open,
    ".bz2": bz2.open,
    ".xz": lzma.open,
}

# Exceptions the decompressors raise on corrupt data; an encrypted zip raises RuntimeError.
_DECOMPRESSION_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def compression_suffix(file_name: str) -> str:
    """Return the file's compression suffix, or an empty string if it has no supported one."""
    return next((suffix for suffix in _DECOMPRESSORS if file_name.endswith(suffix)), "")


@contextmanager
def open_unpacked(path: str, content: bytes | None = None) -> Iterator[BinaryIO]:
    """Open a plain or compressed file as a decompressed binary stream.

    If ``content`` is given, it is read instead and the file is not opened.

    Raises:
        CorruptArchiveError: If decompression fails, including while the stream is being read.
    """
    with (
        io.BufferedReader(open_file(path)) if content is None else io.BytesIO(content)
    ) as raw_stream:
        if not (suffix := compression_suffix(path)):
            yield raw_stream
            return
        try:
            with _DECOMPRESSORS[suffix](raw_stream) as decompressed:
                yield decompressed
        except _DECOMPRESSION_ERRORS as error:
            raise CorruptArchiveError(str(error)) from error
