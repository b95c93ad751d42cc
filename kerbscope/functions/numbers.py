"""SQL expressions for numeric parsing, percentages and scaling."""

from __future__ import annotations

# A range no wider than the absolute plus the relative tolerance is treated as constant.
_RANGE_ABS_TOLERANCE = 1e-8
_RANGE_REL_TOLERANCE = 1e-5

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_missing(number: str) -> str:
    """Check whether a number is null or NaN."""
    return f"({number} IS NULL OR isnan({number}))"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return f"(try_divide({numerator}, {denominator}) * 100)"


def percent_where(condition: str) -> str:
    """Return the percentage of a group's rows that match a condition, treating null as false."""
    return percent(f"count_if({condition})", "count(*)")


def parse_number(value: str) -> str:
    """Parse a decimal string as a double. Anything else, including ``inf``, yields null."""
    return f"try_cast(IF({value} RLIKE r'{_DECIMAL_PATTERN}', {value}, NULL) AS DOUBLE)"


def number_or_zero(value: str) -> str:
    """Cast a value to double, defaulting to 0 for null, NaN and non-numeric strings."""
    return f"coalesce(nanvl(try_cast({value} AS DOUBLE), 0D), 0D)"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Scale a value so ``low`` maps to 0 and ``high`` to 1; return 0 if they are nearly equal."""
    is_constant = f"{high} - {low} <= {_RANGE_ABS_TOLERANCE} + {_RANGE_REL_TOLERANCE} * abs({low})"
    return f"IF({is_constant}, 0D, ({value} - {low}) / ({high} - {low}))"


def total(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (sum, value) -> sum + value)"


def euclidean_distance(left: str, right: str) -> str:
    """Return the Euclidean distance between two coordinate arrays."""
    squared_diffs = f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))"
    return f"sqrt({total(squared_diffs)})"
