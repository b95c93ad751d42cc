"""SQL expressions for parsing timestamps and extracting calendar fields in an explicit time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from kerbscope.functions.literals import text, string_array

# Inclusive hour range of each part of the day. Hours 8 and 18 are not in any range.
DAY_PARTS = {"daytime": (9, 17), "overnight": (0, 7), "evening": (19, 23)}

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# English-locale spreadsheet timestamp formats for ``parse_layouts``. None is enabled by default.
SPREADSHEET_LAYOUTS = (
    "D MMMM YYYY hh:mm:ss",
    "MMM D, YYYY h:mm:ss A",
    "M/D/YYYY h:mm A",
    "DD-MMM-YYYY hh:mm:ss",
    "YYYY-M-D h:m:s",
)

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::\d\d)?)"

# Maps each layout symbol to its timestamp field and the regex that matches it.
_LAYOUT_SYMBOLS = {
    "YYYY": ("year", r"(?!0000)\d{4}"),
    "MMMM": ("month", f"(?i:{'|'.join(MONTHS)})"),
    "MMM": ("month", f"(?i:{'|'.join(name[:3] for name in MONTHS)})"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "DD": ("day", r"\d\d"),
    "D": ("day", r"\d\d?"),
    "hh": ("hour", r"\d\d"),
    "h": ("hour", r"\d\d?"),
    "mm": ("minute", r"\d\d"),
    "m": ("minute", r"\d\d?"),
    "ss": ("second", r"\d\d"),
    "s": ("second", r"\d\d?"),
    "A": ("half", "(?i:AM|PM)"),
    "Z": ("zone", f"{_OFFSET_PATTERN}?"),
}


def parse_timestamp(value: str) -> str:
    """Parse an ISO-style timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    return rf"""try_cast(
        CASE WHEN {value} RLIKE r'{_DATETIME_PATTERN}{_OFFSET_PATTERN}\z' THEN {value}
             WHEN {value} RLIKE r'{_DATETIME_PATTERN}\z' THEN concat({value}, 'Z') END
        AS TIMESTAMP)"""


def parse_layouts(value: str, layouts: Sequence[str]) -> str:
    """Parse a timestamp with the first of ``layouts`` that parses the whole string, or return null.

    In a layout, ``YYYY``, ``MM``, ``DD``, ``hh``, ``mm`` and ``ss`` match fixed-width digits, while
    ``M``, ``D``, ``h``, ``m`` and ``s`` match one or two digits. ``MMMM`` is an English month name,
    ``MMM`` is its three-letter abbreviation, and ``A`` is AM or PM with an hour from 1 to 12; all
    three are case-insensitive. ``Z`` is an optional offset, and other characters match literally.
    Omitted time fields default to 0, and a missing offset defaults to UTC.
    """
    parsed = (_parse_layout(value, layout) for layout in layouts)
    return f"coalesce({', '.join([*parsed, 'timestamp(NULL)'])})"


def _parse_layout(value: str, layout: str) -> str:
    tokens = re.split(f"({'|'.join(_LAYOUT_SYMBOLS)})", layout)
    symbols_by_field = {_LAYOUT_SYMBOLS[symbol][0]: symbol for symbol in tokens[1::2]}
    required_fields = {"year", "month", "day"} | (
        {"hour"} if "half" in symbols_by_field else set()
    )
    if len(symbols_by_field) < len(tokens) // 2 or not required_fields <= set(
        symbols_by_field
    ):
        raise ValueError(
            f"The layout {layout!r} needs YYYY, a month, a day, with A an hour, and no field twice."
        )
    tokens[::2] = map(re.escape, tokens[::2])
    tokens[1::2] = (f"({_LAYOUT_SYMBOLS[symbol][1]})" for symbol in tokens[1::2])
    pattern = text(rf"^{''.join(tokens)}\z")

    field_exprs = {"hour": "'0'", "minute": "'0'", "second": "'0'", "zone": "''"}
    for group, field in enumerate(symbols_by_field, start=1):
        field_exprs[field] = f"regexp_extract({value}, {pattern}, {group})"
    if symbols_by_field["month"] in ("MMM", "MMMM"):
        month_abbrevs = string_array(name[:3].lower() for name in MONTHS)
        field_exprs["month"] = (
            f"array_position({month_abbrevs}, lower(left({field_exprs['month']}, 3)))"
        )
    if "half" in symbols_by_field:
        hour = f"try_cast({field_exprs['hour']} AS INT)"
        is_pm = f"upper({field_exprs['half']}) = 'PM'"
        field_exprs["hour"] = (
            f"IF({hour} > 0 AND {hour} < 13, {hour} % 12 + IF({is_pm}, 12, 0), NULL)"
        )
    iso_expr = """concat({year}, '-', {month}, '-', {day}, ' ', {hour}, ':', {minute}, ':', {second},
                    IF({zone} = '', 'Z', {zone}))""".format(
        **field_exprs
    )
    return f"IF({value} RLIKE {pattern}, try_cast({iso_expr} AS TIMESTAMP), NULL)"


def hours_between(start: str, end: str) -> str:
    """Return the signed, fractional number of hours from ``start`` to ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) / 3.6e9)"


def _wall_clock_seconds(instant: str, zone: str) -> str:
    if zone != "UTC":
        instant = f"from_utc_timestamp({instant}, {text(zone)})"
    return f"unix_seconds({instant})"


def date_of(instant: str, zone: str = "UTC") -> str:
    """Return the calendar date of a timestamp in ``zone``."""
    return f"date_from_unix_date(CAST(floor({_wall_clock_seconds(instant, zone)} / 86400) AS INT))"


def month_of(instant: str, zone: str = "UTC") -> str:
    """Return the first day of a timestamp's month in ``zone``."""
    return f"trunc({date_of(instant, zone)}, 'MONTH')"


def hour_of(instant: str, zone: str = "UTC") -> str:
    """Return the hour of day (0 to 23) of a timestamp in ``zone``."""
    return f"CAST(pmod({_wall_clock_seconds(instant, zone)}, 86400) DIV 3600 AS INT)"


def hour_start(instant: str, zone: str = "UTC") -> str:
    """Truncate a timestamp to the start of its hour in ``zone``."""
    seconds_past_hour = f"pmod({_wall_clock_seconds(instant, zone)}, 3600)"
    return f"timestamp_seconds(unix_seconds({instant}) - {seconds_past_hour})"


def weekday_name(date: str) -> str:
    """Return the full English weekday name of a date."""
    return f"get({string_array(WEEKDAYS)}, weekday({date}))"


def in_day_part(hour: str, day_part: str) -> str:
    """Check whether an hour falls in the given ``DAY_PARTS`` range; false for null."""
    first_hour, last_hour = DAY_PARTS[day_part]
    return f"coalesce({hour} >= {first_hour} AND {hour} <= {last_hour}, false)"
