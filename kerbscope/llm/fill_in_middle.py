"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling.

Each text is split at two points and the middle is moved to the end (Bavarian et al., "Efficient
training of language models to fill in the middle", 2022). Split points are sampled in units such as
code points or lines. A ``BoundarySet`` maps them to the byte offsets at which Spark slices the
UTF-8 bytes, so the text is never decoded. No shuffle is needed, and the random draws are derived
from a hash of the id, so a retried task produces the same splits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbscope.functions import literals
from kerbscope.llm.batches import limit_arrow_batch_size
from kerbscope.llm.boundary_set import BoundarySet
from kerbscope.llm.inputs import select_document_texts
from kerbscope.operators.frames import assign

UNITS = ("code_point", "word", "line")

# Order of the three parts in each FIM format.
_PART_ORDER = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_SPLIT_POINTS_TYPE = pa.struct(
    {"n_units": pa.int64(), "middle_at": pa.int32(), "suffix_at": pa.int32()}
)


@dataclass(frozen=True)
class FillInMiddle:
    """Configuration for splitting documents and inserting sentinel tokens.

    Attributes:
        unit: Split granularity: a ``code_point``, a ``word`` with its trailing ASCII whitespace,
            or a ``line`` with its line feed.
        percent: Percentage of documents to transform; the rest stay ``plain``.
        suffix_first_percent: Percentage of transformed documents that use ``spm``, not ``psm``.
        seed: Random seed. Change it to get different splits, e.g. for another epoch.
        prefix: Sentinel placed before the prefix; likewise for ``suffix`` and ``middle``.
    """

    unit: str = "code_point"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"The unit must be one of {UNITS}.")
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("The shares must be percentages.")
        sentinels = (self.prefix, self.suffix, self.middle)
        overlaps = (
            right.startswith(left[i:])
            for left, right in product(sentinels, sentinels)
            for i in range(1, len(left))
        )
        if any(left in right for left, right in permutations(sentinels, 2)) or any(
            overlaps
        ):
            raise ValueError("No mark may hold another or end as one begins.")

    def mark(self, part: str) -> str:
        """Return the sentinel for ``part`` as a SQL literal."""
        return literals.text(getattr(self, part))


def find_unit_boundaries(text: bytes | pa.Buffer, unit: str) -> BoundarySet:
    """Return the byte offsets at which UTF-8 text can be split, including its start and end."""
    data = np.frombuffer(text, np.uint8)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    if unit == "code_point":
        is_boundary[1:-1] = data[1:] & 0b11000000 != 0b10000000
    elif unit == "line":
        is_boundary[1:-1] = data[:-1] == ord("\n")
    else:
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_boundary[1:-1] = is_space[:-1] > is_space[1:]
    return BoundarySet(is_boundary)


def apply_fill_in_middle(
    docs: DataFrame, config: FillInMiddle = FillInMiddle()
) -> DataFrame:
    """Return the ``doc_id``, ``n_units``, ``form`` and training ``text`` for each row.

    ``prefix_chars`` and ``middle_chars`` count code points and are null when ``form`` is ``plain``.
    Null and empty texts stay plain, as do texts containing a sentinel, so ``restore_text`` is
    always lossless. Equal split points give an empty middle, and texts are never truncated. Rows
    with duplicate or null ids share their random draws and are all returned. Other columns are
    ignored, and empty input gives an empty result.
    """

    def find_split_points(text: pa.StringScalar, *draws: int) -> tuple[int, int, int]:
        boundaries = find_unit_boundaries(text.as_buffer(), config.unit)
        ranks = sorted(draw % len(boundaries) for draw in draws)
        return len(boundaries) - 1, *map(boundaries.select, ranks)

    @F.arrow_udf("n_units bigint, middle_at int, suffix_at int")
    def split_points_udf(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(find_split_points, texts, draws_a.to_pylist(), draws_b.to_pylist())
            ),
            _SPLIT_POINTS_TYPE,
        )

    limit_arrow_batch_size(docs.sparkSession)
    df = _with_random_draws(select_document_texts(docs), config.seed)
    df = assign(
        df.withColumn("cuts", split_points_udf("text", "one_cut", "other_cut")),
        form=_choose_form(config),
        prefix=_byte_substring("0", "cuts.middle_at"),
        middle=_byte_substring("cuts.middle_at", "cuts.suffix_at"),
        suffix=_byte_substring("cuts.suffix_at", "octet_length(text)"),
    )
    cases = (
        f"WHEN '{form}' THEN concat({', '.join(f'{config.mark(part)}, {part}' for part in parts)})"
        for form, parts in _PART_ORDER.items()
    )
    return df.selectExpr(
        "doc_id",
        "cuts.n_units",
        "form",
        "IF(form = 'plain', NULL, bigint(length(prefix))) AS prefix_chars",
        "IF(form = 'plain', NULL, bigint(length(middle))) AS middle_chars",
        f"CASE form {' '.join(cases)} ELSE text END AS text",
    )


def restore_text(text: str, form: str, config: FillInMiddle = FillInMiddle()) -> str:
    """Build a SQL expression that recovers the original text by splitting on the sentinels."""

    def reassemble(parts: tuple[str, ...]) -> str:
        part_exprs = {
            part: f"substring_index({text}, {config.mark(part)}, -1)" for part in parts
        }
        for part, next_part in zip(parts, parts[1:]):
            part_exprs[part] = (
                f"substring_index({part_exprs[part]}, {config.mark(next_part)}, 1)"
            )
        return "concat({prefix}, {middle}, {suffix})".format(**part_exprs)

    cases = (
        f"WHEN '{name}' THEN {reassemble(parts)}" for name, parts in _PART_ORDER.items()
    )
    return f"CASE {form} {' '.join(cases)} ELSE {text} END"


def _with_random_draws(df: DataFrame, seed: int) -> DataFrame:
    """Add four independent 32-bit values derived deterministically from the seed and the id."""
    hashed = assign(
        df, digest=f"sha2(concat('{seed:d}:', coalesce(string(doc_id), '')), 256)"
    )
    draws = {
        name: f"bigint(conv(substring(digest, {8 * i + 1}, 8), 16, 10))"
        for i, name in enumerate(("one_cut", "other_cut", "use_draw", "form_draw"))
    }
    return assign(hashed, **draws)


def _choose_form(config: FillInMiddle) -> str:
    has_sentinel = " OR ".join(
        f"contains(text, {config.mark(part)})" for part in _PART_ORDER["psm"]
    )
    return f"""CASE WHEN text = '' OR use_draw % 100 >= {config.percent} THEN 'plain'
                    WHEN {has_sentinel} THEN 'plain'
                    WHEN form_draw % 100 < {config.suffix_first_percent} THEN 'spm'
                    ELSE 'psm' END"""


def _byte_substring(start: str, stop: str) -> str:
    return f"string(substring(binary(text), {start} + 1, {stop} - {start}))"
