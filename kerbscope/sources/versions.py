"""Atomically replace a directory's data by writing a new version and then publishing a pointer."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from kerbscope.sources import storage

_POINTER_FOLDER = "_published"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Version:
    """A version's 1-based number, its directory, and the metadata it was published with."""

    number: int
    folder: str
    note: dict[str, Any] = field(default_factory=dict)


class VersionStore:
    """Manage version directories ``v<n>``. The current version is the highest with a pointer.

    A pointer is a small file in ``_published`` that is valid only if it parses completely. This makes
    commits atomic without a rename, which object stores lack, and never affects readers of older
    versions. Nothing is overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folder(self, number: int) -> str:
        """Return the directory of a version."""
        return f"{self.path}/v{number}"

    def draft(self) -> Version:
        """Return the next version, skipping directories used by earlier attempts, even failed ones."""
        number = 1 + max(
            [
                0,
                *self._numbers(self.path),
                *self._numbers(f"{self.path}/{_POINTER_FOLDER}"),
            ]
        )
        return Version(number, self.folder(number))

    def publish(self, draft: Version, /, **metadata: Any) -> None:
        """Commit a fully written draft as the current version."""
        storage.write_text(
            self.spark, self._pointer(draft.number), json.dumps(metadata)
        )

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none yet."""
        return self._first_published(newest_first=True)

    def first(self) -> Version | None:
        """Return the earliest published version, or None if there is none yet."""
        return self._first_published(newest_first=False)

    def holds_other_data(self) -> bool:
        """Return whether the path contains anything other than versions and their pointers."""
        other_names = (
            name
            for name in self._names(self.path)
            if not _VERSION_NAME_PATTERN.fullmatch(name)
        )
        return bool(set(other_names) - {_POINTER_FOLDER}) or storage.is_file(
            self.spark, self.path
        )

    def _first_published(self, newest_first: bool) -> Version | None:
        for number in sorted(
            self._numbers(f"{self.path}/{_POINTER_FOLDER}"), reverse=newest_first
        ):
            if (
                metadata := storage.read_json(self.spark, self._pointer(number))
            ) is not None:
                return Version(number, self.folder(number), metadata)
        return None

    def _pointer(self, number: int) -> str:
        return f"{self.path}/{_POINTER_FOLDER}/v{number}"

    def _numbers(self, directory: str) -> list[int]:
        matches = map(_VERSION_NAME_PATTERN.fullmatch, self._names(directory))
        return [int(match[1]) for match in matches if match]

    def _names(self, directory: str) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in storage.glob_paths(self.spark, directory, "*")
        ]
