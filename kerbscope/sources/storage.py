"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def count_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the paths under ``directory`` that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, f"{escape_glob(directory)}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ())


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return sizes in bytes, keyed by path, for one file or the files directly in a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.isFile(hadoop_path):
        return {path: fs.getFileStatus(hadoop_path).getLen()}
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    files = (status for status in statuses if status.isFile())
    return {f"{path}/{status.getPath().getName()}": status.getLen() for status in files}


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a small JSON file, or return None if it is missing, truncated or malformed."""
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return None
