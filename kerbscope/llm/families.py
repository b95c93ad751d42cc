"""Downweight families of near-duplicate texts so that they do not dominate corpus counts.

Each text is sampled by taking the shingles that start at its smallest token hashes, most of which
it shares with its near-duplicates. Its family size is estimated as the median document frequency of
those samples. A few edits therefore do not remove a text from its family, and a single shared
passage does not add it to one. Texts are never compared pairwise or shuffled, and only built-in
expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.functions.literals import double
from kerbscope.operators.frames import aggregate, assign, materialise, with_scalars

_SHINGLE_TOKENS = 5
_NUM_SAMPLES = 7

# This minimum keeps the frequent samples per group below 700,000, few enough to broadcast.
_MIN_SHARE = 1e-5


def with_shingle_samples(texts: DataFrame) -> DataFrame:
    """Add ``samples``, shingle hashes sampled from ``tokens``. Short texts repeat some samples."""

    def hash_shingle(rank: int) -> str:
        anchor = f"get(anchors, {rank} % greatest(size(anchors), 1))"
        return f"xxhash64(slice(tokens, int(array_position(tokens, {anchor})), {_SHINGLE_TOKENS}))"

    # Hashing every shingle would require a lambda, which is interpreted and takes twice as long.
    anchored = assign(
        texts, anchors=f"slice(sort_array(array_distinct(tokens)), 1, {_NUM_SAMPLES})"
    )
    samples = f"array({', '.join(map(hash_shingle, range(_NUM_SAMPLES)))})"
    return assign(anchored, samples=samples).drop("anchors")


def find_frequent_samples(
    sampled: DataFrame, group_cols: Sequence[str], max_share: float
) -> DataFrame:
    """Return each ``sample`` that is too frequent in any group, with its weight in every group.

    Each of ``group_cols`` is an indicator column: 1 for texts in the group and 0 otherwise. A
    family's total weight is capped at one text or ``max_share`` of the group, whichever is larger.
    Regardless of corpus size, a group therefore has fewer frequent samples than the number of
    samples per text divided by ``max_share``.
    """
    if not _MIN_SHARE <= max_share <= 1:
        raise ValueError(f"The share of a family must lie between {_MIN_SHARE} and 1.")
    # Append a null sample to every text so that its count gives the group total.
    exploded = sampled.selectExpr(
        "explode(array_append(array_distinct(samples), NULL)) sample", *group_cols
    )
    counts = aggregate(
        exploded, ["sample"], **{col: f"sum({col})" for col in group_cols}
    )
    counts = materialise(counts.where(" OR ".join(f"{col} > 1" for col in group_cols)))
    caps = {
        f"most_{col}": f"greatest(max({col}) * {double(max_share)}, 1)"
        for col in group_cols
    }
    weights = (
        f"most_{col} / greatest({col}, most_{col}) AS {col}" for col in group_cols
    )
    weighted = with_scalars(counts, aggregate(counts, **caps)).selectExpr(
        "sample", *weights
    )
    return materialise(weighted.where(" OR ".join(f"{col} < 1" for col in group_cols)))


def with_family_weights(sampled: DataFrame, frequent_samples: DataFrame) -> DataFrame:
    """Multiply each group column by the median weight of the text's samples."""
    group_cols = frequent_samples.drop("sample").columns
    df = sampled
    weights = F.broadcast(
        frequent_samples.selectExpr(
            "sample", f"struct({', '.join(group_cols)}) AS weights"
        )
    )
    for i in range(_NUM_SAMPLES):
        df = assign(df, sample=f"samples[{i}]")
        df = df.join(weights, "sample", "left").withColumnRenamed(
            "weights", f"weights_{i}"
        )

    def median_weight(col: str) -> str:
        sample_weights = ", ".join(
            f"coalesce(weights_{i}.{col}, 1D)" for i in range(_NUM_SAMPLES)
        )
        return f"sort_array(array({sample_weights}))[{_NUM_SAMPLES // 2}]"

    weighted = assign(
        df, **{col: f"{col} * {median_weight(col)}" for col in group_cols}
    )
    return weighted.select(sampled.columns).drop("samples")
