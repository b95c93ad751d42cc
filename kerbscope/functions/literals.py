"""Convert Python values to Spark SQL literals."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

_NEEDS_ESCAPE = re.compile(r"[\\'$]|[^\S ]")


def text(value: str) -> str:
    """Return an escaped string literal that is safe for any input."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def string_array(values: Iterable[str]) -> str:
    """Return an array literal typed as ``ARRAY<STRING>``, even when empty."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def double(value: float) -> str:
    """Return a double literal. Spark would parse an unsuffixed ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def day(value: date) -> str:
    """Return a date literal."""
    return f"DATE '{value.isoformat()}'"
