"""Small synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = (
    *"key print stays words seed place rules found model verdict kept fingerprint".split(),
    *"component_id length offset sequence_id token_ids segment tokens _0 _1 _key _word".split(),
    *("TEXT", "a.b", "odd `name"),
)


def generate_prose(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rank = int(vocab_size ** rng.random())
        syllables = (
            "ka lo mi né ru so ti vu wy zo".split()[int(digit)] for digit in str(rank)
        )
        return "".join(syllables) + rng.choice([" "] * 12 + [", ", ". ", ".\n"])

    return "".join(generate_word() for _ in range(num_words)).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicates, and an id with two texts."""
    return [
        (-5, generate_prose(1, 60)),
        (1, None),
        (2, ""),
        (3, " \t\n\r"),
        (4, "One"),
        (5, generate_prose(2, 30_000)),
        (6, generate_prose(3, 40)),
        (6, generate_prose(3, 40)),
        (7, generate_prose(4, 50)),
        (7, generate_prose(5, 50)),
        (None, generate_prose(6, 45)),
        (None, None),
        (2**62, "Ünï çode 字字 😀 é İß\x00\x1c\x85 ## <|endoftext|> " + "x" * 3000),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs and add the conflicting columns."""
    return add_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a dataset table as tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_ids_and_texts(df: DataFrame) -> Counter:
    """Collect (doc_id, text) pairs, asserting that the other ``documents`` columns are unchanged."""
    rows = df.collect()
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(set(row[2:]) == {"extra"} for row in rows)
    return to_multiset(row[:2] for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
