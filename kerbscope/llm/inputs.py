"""Select and cast an operator's input columns without colliding with other column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbscope.functions import literals
from kerbscope.operators.frames import assign

# Distinguishes rows that have duplicate or null ids but different texts.
ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def with_typed_columns(frame: DataFrame, /, **types: str) -> DataFrame:
    """Add copies of the named columns, cast to the given types.

    The original columns are renamed by position to avoid name collisions. Use
    ``restore_original_columns`` to restore them.
    """

    def cast_column(name: str, data_type: str) -> str:
        if name not in frame.columns:
            raise ValueError(f"The table lacks the column {name}.")
        return f"CAST(_{frame.columns.index(name)} AS {data_type}) AS {name}"

    return frame.toDF(*_positional_names(frame)).selectExpr(
        "*", *map(cast_column, types, types.values())
    )


def with_normalized_inputs(frame: DataFrame, /, **types: str) -> DataFrame:
    """Apply ``with_typed_columns`` and replace null ``text`` with an empty string."""
    typed_df = with_typed_columns(frame, **types)
    return assign(typed_df, text="coalesce(text, '')") if "text" in types else typed_df


def normalize_documents(docs: DataFrame) -> DataFrame:
    """Apply ``with_normalized_inputs`` to the ``doc_id`` and ``text`` columns."""
    return with_normalized_inputs(docs, doc_id="bigint", text="string")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``."""
    return normalize_documents(docs).select("doc_id", "text")


def restore_original_columns(
    df: DataFrame, original: DataFrame, /, **overrides: str
) -> DataFrame:
    """Project rows from ``with_normalized_inputs(original)`` back to the columns of ``original``.

    A column named in ``overrides`` takes the value of that expression wherever it is not null.
    """
    exprs = (
        f"coalesce({overrides[name]}, {column})" if name in overrides else column
        for name, column in zip(original.columns, _positional_names(original))
    )
    return df.selectExpr(*exprs).toDF(*original.columns)


def token_hashes(text: str, pattern: str) -> str:
    """Build a SQL expression for the 64-bit hashes of ``pattern`` matches in ``text``, in order."""
    tokens = f"regexp_extract_all({text}, {literals.text(pattern)}, 0)"
    return f"transform({tokens}, token -> xxhash64(token))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL expression ``body``, evaluating it once per row.

    An intermediate column is not enough: the optimiser may inline it into a filter or lambda body.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _positional_names(frame: DataFrame) -> list[str]:
    return [f"_{i}" for i in range(len(frame.columns))]
