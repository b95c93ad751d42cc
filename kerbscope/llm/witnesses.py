"""Hash one block of a Merkle tree and build each leaf's witness (inclusion proof) in one pass.

A witness has one step for each level above its leaf. A step holds the concatenated sibling hashes
``before`` and ``after`` the node on the path to the root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

Witness = list[dict[str, str]]


@dataclass(slots=True)
class _Subtree:
    digest: str
    witnesses: list[Witness]


class IncrementalTree:
    """An append-only Merkle tree that stores only the incomplete sibling group at each level.

    Each subtree carries the partial witnesses of its leaves. When it is added to a group, they
    record the existing siblings, and each sibling completed later is appended to them.
    """

    def __init__(self, arity: int) -> None:
        self._arity = arity
        self._runs: list[list[_Subtree]] = []

    def append(self, digest: str, witness: Witness | None = None) -> None:
        """Add a leaf or a block root. If given, ``witness`` is updated in place as the tree grows."""
        self._join(0, _Subtree(digest, [] if witness is None else [witness]))

    def close(self, min_height: int = 0) -> str:
        """Hash the incomplete groups and return the root, at least ``min_height`` levels up."""
        level = 0
        while (
            level < max(min_height, len(self._runs) - 1) or len(self._runs[level]) > 1
        ):
            if self._runs[level]:
                self._complete(level)
            level += 1
        (root,) = self._runs[level]
        # Drop the extra step recorded when the root was added to a group, as it has no parent.
        for witness in root.witnesses:
            witness.pop()
        return root.digest

    def _join(self, level: int, subtree: _Subtree) -> None:
        if level == len(self._runs):
            self._runs.append([])
        siblings, left_digests = self._runs[level], ""
        for sibling in siblings:
            left_digests += sibling.digest
            for witness in sibling.witnesses:
                witness[level]["after"] += subtree.digest
        for witness in subtree.witnesses:
            witness.append({"before": left_digests, "after": ""})
        siblings.append(subtree)
        if len(siblings) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        children, self._runs[level] = self._runs[level], []
        digest = hashlib.sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        self._join(
            level + 1,
            _Subtree(digest, [w for child in children for w in child.witnesses]),
        )
