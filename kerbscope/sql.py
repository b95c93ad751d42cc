"""Reference DuckDB SQL for the named queries, used to verify their results on small datasets.

Each ``<name>.sql`` file is stored next to the code that it mirrors. Its ``-- uses:`` lines declare
the other statements that it reads as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _find_sql_files()


def read_statement(name: str) -> str:
    """Return the SQL text of a statement."""
    return _find_sql_files()[name].read_text(encoding="utf-8").strip()


def resolve_build_order(name: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order, then its own."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(read_statement(name))
        for dep in line.split(", ")
    ]
    all_deps = [step for dep in direct_deps for step in resolve_build_order(dep)]
    return list(dict.fromkeys([*all_deps, name]))


def build_standalone_query(name: str) -> str:
    """Inline a statement and its dependencies as CTEs, so that it reads only the input tables."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{read_statement(step)}\n)"
        for step in resolve_build_order(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
