"""Filter documents by quality using text statistics and a hashed n-gram likelihood ratio.

Two multinomials over hashed unigrams and bigrams are fitted, one to trusted texts and one to the
raw corpus (Xie et al., "Data selection for language models via importance resampling", 2023). A
document is kept unless its n-grams are on average clearly less likely in trusted text. Only
built-in expressions are used, and applying a fitted model requires no shuffle.

Many exact or near duplicates of a text would make its n-grams look typical of raw text, causing
all of them to be rejected. Every text is therefore counted, but the members of a large
near-duplicate family share a single weight.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbscope.functions import literals
from kerbscope.llm.families import (
    find_frequent_samples,
    with_family_weights,
    with_shingle_samples,
)
from kerbscope.llm.inputs import (
    WORD_PATTERN,
    restore_original_columns,
    normalize_documents,
    select_document_texts,
    let,
    token_hashes,
    with_normalized_inputs,
)
from kerbscope.operators.frames import aggregate, assign, materialise, with_scalars
from kerbscope.operators.joins import lookup_join

# Tokens are words and runs of other non-whitespace characters, since punctuation is the strongest
# signal of low-quality text.
_TOKEN_HASHES = token_hashes("lower(text)", WORD_PATTERN + r"|[^\s\p{L}\p{M}\p{N}]+")
_SYMBOL = "[#*$%&|<>]"
_LOG_RATIO = "coalesce(ln((trusted + smoothing) / (raw * scale + smoothing)), 0D)"
_CORPORA = ("trusted", "raw")


@dataclass(frozen=True)
class QualityModelConfig:
    """Settings for counting n-grams.

    Attributes:
        buckets: Number of hash buckets in each multinomial.
        smoothing: Pseudocount added to every bucket of both corpora, so that sparse buckets get a
            log ratio near 0.
        family_share: Maximum weight of one near-duplicate family, as a fraction of the trusted or
            raw texts. A family never weighs less than one text.
    """

    buckets: int = 10_000
    smoothing: float = 5.0
    family_share: float = 5e-5

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.smoothing <= 0:
            raise ValueError("The buckets and the smoothing must be positive.")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept.

    At most ``most_repeated_percent`` of its words may fall in repeated windows of ``window_words``
    words. ``least_log_ratio`` is in nats per n-gram: the default rejects a text whose n-grams are
    on average less than three quarters as likely in trusted text as in the corpus.
    """

    least_words: int = 10
    window_words: int = 5
    most_repeated_percent: int = 20
    least_log_ratio: float = -0.3


def fit_quality_model(
    trusted: DataFrame,
    raw: DataFrame,
    config: QualityModelConfig = QualityModelConfig(),
) -> DataFrame:
    """Compute the ``log_ratio`` of trusted to raw probability for each n-gram ``bucket``.

    All texts in both inputs are counted, and raw counts are scaled to the trusted total. If either
    input has no n-grams, all log ratios are 0. The counts are returned as ``trusted`` and ``raw``.
    """
    trusted_df = with_normalized_inputs(trusted, text="string").selectExpr(
        "text", "1 AS trusted", "0 AS raw"
    )
    combined_df = trusted_df.union(
        with_normalized_inputs(raw, text="string").selectExpr("text", "0", "1")
    )
    return _fit_ngram_model(combined_df, lambda df: df, config)


def fit_quality_model_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityModelConfig = QualityModelConfig(),
) -> DataFrame:
    """Fit as in ``fit_quality_model``, trusting documents whose ``quality`` label is 1.

    All documents form the raw corpus, and both corpora are read in the same scans. Null ids and
    null labels never mark a document as trusted, and duplicate labels count once.
    """
    trusted_ids = with_normalized_inputs(labels, doc_id="bigint", quality="int").where(
        "quality = 1"
    )
    trusted_ids = materialise(aggregate(trusted_ids, ["doc_id"], trusted="1"))

    def with_corpus_flags(df: DataFrame) -> DataFrame:
        labelled_df = lookup_join(df, trusted_ids, ["doc_id"], "left")
        return assign(labelled_df, trusted="coalesce(trusted, 0)", raw="1")

    return _fit_ngram_model(select_document_texts(docs), with_corpus_flags, config)


def judge_quality(
    docs: DataFrame, model: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and a ``kept`` flag for each row.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated windows. ``base_failed`` flags texts that are too short or too
    repetitive. Null and empty texts fail this check and have a ``log_ratio`` of 0. Long texts are
    not truncated, and the ratio threshold is inclusive. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    lines_expr = r"filter(split(text, r'\n'), line -> line RLIKE r'\S')"
    metric_exprs = (
        "n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"bigint(regexp_count(text, {literals.text(_SYMBOL)})) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "n_repeat_words",
        f"{_fails_base_rules(rules)} AS base_failed",
        f"{_passes_quality_rules(rules)} AS kept",
        "log_ratio",
    )
    # The inline() generator keeps a caller's filter on a metric from being pushed down into the
    # array lambdas.
    metrics_df = assign(_with_quality_metrics(docs, model, rules), lines=lines_expr)
    struct_df = metrics_df.selectExpr(
        "doc_id", f"struct({', '.join(metric_exprs)}) AS figures"
    )
    return struct_df.selectExpr("doc_id", "inline(array(figures))")


def drop_low_quality(
    docs: DataFrame, model: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all their original columns."""
    metrics_df = _with_quality_metrics(docs, model, rules)
    # A plain filter would be pushed down to the scan, duplicating each array expression per use.
    flagged_df = assign(
        metrics_df, kept=f"explode(array({_passes_quality_rules(rules)}))"
    )
    return restore_original_columns(flagged_df.where("kept"), docs)


def _with_quality_metrics(
    docs: DataFrame, model: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add ``words``, ``n_words``, ``n_repeat_words`` and ``log_ratio``.

    Expressions inside a lambda are interpreted, so words and windows get their own columns. This
    keeps splitting, sorting and duplicate detection in generated code.
    """
    df = _with_log_ratio(normalize_documents(docs), model)
    df = assign(df, words=r"regexp_extract_all(text, r'\S+', 0)")
    return _with_repeated_word_count(
        assign(df, n_words="bigint(size(words))"), rules.window_words
    )


def _fails_base_rules(rules: QualityRules) -> str:
    return (
        f"(n_words < {rules.least_words}"
        f" OR 100 * n_repeat_words > {rules.most_repeated_percent} * n_words)"
    )


def _passes_quality_rules(rules: QualityRules) -> str:
    return f"(NOT {_fails_base_rules(rules)} AND log_ratio >= {literals.double(rules.least_log_ratio)})"


def _fit_ngram_model(
    texts: DataFrame,
    with_corpus_flags: Callable[[DataFrame], DataFrame],
    config: QualityModelConfig,
) -> DataFrame:
    """Fit in two scans: find near-duplicate families, then count n-grams of both corpora at once."""

    def sample_shingles(df: DataFrame) -> DataFrame:
        return with_shingle_samples(assign(df, tokens=_TOKEN_HASHES).drop("text"))

    frequent_samples = find_frequent_samples(
        with_corpus_flags(sample_shingles(texts).drop("tokens")),
        _CORPORA,
        config.family_share,
    )
    ngrams = _explode_ngram_buckets(
        with_family_weights(
            sample_shingles(with_corpus_flags(texts)), frequent_samples
        ),
        config.buckets,
    )
    sum_exprs = {corpus: f"sum({corpus})" for corpus in _CORPORA}
    zero_counts = texts.sparkSession.range(config.buckets).selectExpr("id", "0D", "0D")
    counts = aggregate(
        aggregate(ngrams, ["bucket"], **sum_exprs).union(zero_counts),
        ["bucket"],
        **sum_exprs,
    )
    counts = materialise(counts)
    scale = aggregate(counts, scale="try_divide(sum(trusted), sum(raw))")
    counts = assign(
        with_scalars(counts, scale), smoothing=literals.double(config.smoothing)
    )
    return counts.selectExpr("bucket", f"{_LOG_RATIO} AS log_ratio", *_CORPORA)


def _explode_ngram_buckets(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Return one row per n-gram of ``tokens``, with its ``bucket`` and its text's corpus weights."""
    # Same n-grams as in _with_log_ratio, but exploding them into rows keeps them in generated code.
    positions = assign(
        texts, at="explode(IF(size(tokens) > 0, sequence(1, size(tokens)), NULL))"
    )
    bigram = "IF(at < size(tokens), xxhash64(tokens[at - 1], tokens[at]), NULL)"
    ngrams = positions.selectExpr(
        *_CORPORA, f"stack(2, tokens[at - 1], {bigram}) AS gram"
    )
    return ngrams.where("gram IS NOT NULL").selectExpr(
        f"pmod(gram, {num_buckets}) AS bucket", *_CORPORA
    )


def _with_log_ratio(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the mean ``log_ratio`` of the unigrams and bigrams of the lower-cased ``text``."""
    left_tokens, right_tokens = (
        f"slice(tokens, {start}, greatest(size(tokens) - 1, 0))" for start in (1, 2)
    )
    bigrams = (
        f"zip_with({left_tokens}, {right_tokens}, (head, tail) -> xxhash64(head, tail))"
    )
    ngrams = let("tokens", _TOKEN_HASHES, f"concat(tokens, {bigrams})")
    total = "aggregate(grams, 0D, (total, gram) -> total + ratios[pmod(gram, buckets)])"
    mean = let("grams", ngrams, f"{total} / greatest(size(grams), 1)")
    mean = let("ratios", "model", let("buckets", "bigint(size(ratios))", mean))
    # Every plan step that carries the model copies it per row, so use it in a single projection.
    ratios = "sort_array(collect_list(struct(bucket, log_ratio))).log_ratio"
    return assign(
        with_scalars(df, aggregate(model, model=ratios)), log_ratio=mean
    ).drop("model")


def _with_repeated_word_count(df: DataFrame, window_size: int) -> DataFrame:
    """Add the number of ``words`` covered by repeated windows. Sorting makes duplicates adjacent."""
    first_hashes = f"slice(hashes, 1, greatest(size(hashes) - {window_size - 1}, 0))"
    remaining_hashes = "".join(
        f", hashes[place + {offset}]" for offset in range(1, window_size)
    )
    windows = (
        f"transform({first_hashes}, (head, place) -> xxhash64(head{remaining_hashes}))"
    )
    indexed_windows = "arrays_zip(windows, sequence(1, size(windows)))"
    is_duplicate = (
        "entry.code IN (get(ranked, rank - 1).code, get(ranked, rank + 1).code)"
    )
    newly_covered = f"transform(starts, (at, rank) -> least(at - get(starts, rank - 1), {window_size}))"
    column_exprs = {
        "windows": let("hashes", "transform(words, word -> xxhash64(word))", windows),
        "ranked": f"""CASE WHEN size(array_distinct(windows)) < size(windows)
            THEN CAST(sort_array({indexed_windows}) AS array<struct<code: bigint, at: int>>) END""",
        "starts": f"sort_array(filter(ranked, (entry, rank) -> {is_duplicate}).at)",
        "n_repeat_words": f"coalesce(aggregate({newly_covered}, 0L, (total, more) -> total + more), 0L)",
    }
    for name, expr in column_exprs.items():
        df = assign(df, **{name: expr})
    return df
