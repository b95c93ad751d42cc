"""Direct file I/O on shared storage from Spark tasks, using PyArrow."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def is_supported_path(path: str) -> bool:
    """Return whether PyArrow supports a fully qualified path's file system and has its client."""
    try:
        _resolve_filesystem(path)
    except (OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return False
    return True


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, given its fully qualified Spark path."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Create a file for writing. The parent folder must already exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def file_sizes(path: str) -> dict[str, int]:
    """Map path to size in bytes for a fully qualified file, or each file directly in a folder."""
    filesystem, fs_path = _resolve_filesystem(path)
    file_info = filesystem.get_file_info(fs_path)
    if file_info.is_file:
        return {path: file_info.size}
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return {
        f"{path}/{entry.base_name}": entry.size for entry in entries if entry.is_file
    }


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_prefix := re.match(r"(?:file:(?://)?)?(?=/)", path):
        return fs.LocalFileSystem(), path[local_prefix.end() :]
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
