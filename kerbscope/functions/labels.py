"""SQL expressions for parsing offence labels, which are exported as a list serialised in a string."""

from __future__ import annotations

from collections.abc import Sequence

from kerbscope.functions.literals import text

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Fast path: about 90% of values have no padding or escapes, and splitting is far faster than parsing.
_PLAIN_ITEM = r'"\w[^"\\]*+(?<=\w)"'
_PLAIN_LIST = rf"^\[{_PLAIN_ITEM}(?:,{_PLAIN_ITEM})*+\]\z"

_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_BARE_ITEM = r"(?:None|True|False|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
_PYTHON_ITEM = f"(?:u?{_STRING}|{_BARE_ITEM})"
_STRING_LIST = rf"(?s)^\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*+)?\]\z"
_PYTHON_LIST = rf"(?s)^\[\s*{_PYTHON_ITEM}\s*(?:,\s*{_PYTHON_ITEM}\s*)*+,?\s*\]\z"


def strip(value: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({value}, {text(WHITESPACE)})"


def is_python_list(field: str) -> str:
    """Check whether a field is a list with a trailing comma, ``u`` prefixes or unquoted items."""
    trimmed = strip(field)
    is_python_only = f"{trimmed} RLIKE {text(_PYTHON_LIST)} AND {trimmed} NOT RLIKE {text(_STRING_LIST)}"
    return f"coalesce({is_python_only}, false)"


def parse_label_list(field: str, python_lists: bool = False) -> str:
    """Parse a field into an array of trimmed labels, keeping duplicates.

    A JSON list, with double or single quotes, yields its items. Null or blank input yields an empty
    array, and any other string is treated as a single label. If ``python_lists`` is set, values
    matching ``is_python_list`` are also parsed as lists, with each item returned as a string.
    """
    if python_lists:
        tokens = f"regexp_extract_all({field}, {text(f'{_STRING}|{_BARE_ITEM}')}, 0)"
        quoted_item = f"""IF(item RLIKE r'^[\\w.+-]', concat('"', item, '"'), item)"""
        json_expr = f"concat('[', array_join(transform({tokens}, item -> {quoted_item}), ','), ']')"
        lenient_labels, strict_labels = map(parse_label_list, (json_expr, field))
        return f"IF({is_python_list(field)}, {lenient_labels}, {strict_labels})"
    trimmed = strip(field)
    list_contents = f"substr({field}, 3, length({field}) - 4)"
    json_expr = f"from_json({trimmed}, 'array<string>', map('allowUnquotedControlChars', 'true'))"
    items = f"transform(array_compact({json_expr}), item -> {strip('item')})"
    plain_items = f"""split(replace({list_contents}, '","', '"'), '"')"""
    return f"""CASE WHEN {field} RLIKE r'{_PLAIN_LIST}' THEN {plain_items}
                    WHEN {trimmed} RLIKE {text(_STRING_LIST)} THEN coalesce({items}, array({trimmed}))
                    WHEN {trimmed} != '' THEN array({trimmed})
                    ELSE array() END"""


def is_one_of(label: str, allowed: Sequence[str]) -> str:
    """Check whether the label exactly matches one of ``allowed``; false for null."""
    if not allowed:
        return "false"
    return f"coalesce({label} IN ({', '.join(map(text, allowed))}), false)"
