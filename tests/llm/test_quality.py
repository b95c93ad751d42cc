"""Test text statistics and likelihood ratios against plain Python, and predictions on held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import regex
import xxhash

from kerbscope.llm import queries
from kerbscope.llm.corpus import Corpus
from kerbscope.llm.quality import (
    QualityModelConfig,
    QualityRules,
    drop_low_quality,
    fit_quality_model,
    fit_quality_model_from_labels,
    judge_quality,
)
from tests.helpers import collect_sorted_rows, table
from tests.llm import plain
from tests.llm.samples import (
    to_multiset,
    documents,
    collect_ids_and_texts,
    make_edge_case_documents,
    get_physical_plan,
    generate_prose,
    read_table_rows,
)


def make_constant_model(spark, log_ratio=0.0):
    return table(spark, "bucket long, log_ratio double", [(0, log_ratio)])


def kept_verdicts(docs, model):
    return judge_quality(docs, model).where("kept")


def hash_to_buckets(text, num_buckets):
    tokens = regex.findall(
        r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N} \t-\r]+", text.lower()
    )
    hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    for first, second in plain.grams(
        [value.to_bytes(8, "little") for value in hashes], 2
    ):
        hashes.append(xxhash.xxh64_intdigest(second, xxhash.xxh64_intdigest(first, 42)))
    return [(value - (value >> 63 << 64)) % num_buckets for value in hashes]


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "A",
        "#",
        "\n",
        "\n",
        " ",
        " ",
        " ",
        "\r",
        "\x0b",
        "\xa0",
        "😀",
        "a a a ",
    ]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=n))) for n in range(10, 160)
    ]
    # Repetition threshold boundary: 10 repeated words out of 50 pass, but 10 out of 49 fail.
    for num_unique in (39, 40):
        rows.append(
            (200 + num_unique, "a b c d e " * 2 + " ".join(map(str, range(num_unique))))
        )
    docs = documents(spark, rows)
    model = make_constant_model(spark)
    statistics = [(doc_id, *plain.text_statistics(text)) for doc_id, text in rows]
    assert [row[-2:] for row in statistics[-2:]] == [(10, True), (10, False)]
    assert to_multiset(judge_quality(docs, model)) == to_multiset(
        (*row, not row[-1], 0.0) for row in statistics
    )
    passing_rows = [row for row, stats in zip(rows, statistics) if not stats[-1]]
    assert collect_ids_and_texts(drop_low_quality(docs, model)) == to_multiset(
        passing_rows
    )


def test_log_ratios_match_smoothed_multinomials(spark):
    good_texts = [generate_prose(seed, 150) for seed in range(20)]
    junk_texts = [
        generate_prose(seed, 150).replace(" ", "### ") for seed in range(20, 24)
    ]
    trusted_counts, raw_counts = (
        Counter(bucket for text in texts for bucket in hash_to_buckets(text, 997))
        for texts in (good_texts[:10], good_texts + junk_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()

    def expected_log_ratio(text):
        ratios = [
            math.log((trusted_counts[b] + 5) / (raw_counts[b] * scale + 5))
            for b in hash_to_buckets(text, 997)
        ]
        return sum(ratios) / len(ratios)

    docs = documents(spark, list(enumerate(good_texts + junk_texts)))
    model = fit_quality_model(docs.where("doc_id < 10"), docs, QualityModelConfig(997))
    actual = collect_sorted_rows(
        judge_quality(docs, model), "doc_id", "kept", "log_ratio"
    )
    assert [ratio for *_, ratio in actual] == pytest.approx(
        list(map(expected_log_ratio, good_texts + junk_texts))
    )
    assert [kept for _, kept, _ in actual] == [True] * 20 + [False] * 4


def test_duplicate_texts_do_not_affect_scores(spark, either_plan):
    # The junk text is synthetic test data.
    clean_text, junk_text = generate_prose(30, 150), generate_prose(31, 150).replace(
        " ", "### "
    )
    good_texts = [generate_prose(seed, 150) for seed in range(20)] + [
        generate_prose(0, 150)
    ] * 2
    texts = (
        good_texts + [good_texts[0], junk_text, junk_text, None, ""] + [clean_text] * 14
    )

    def expected_log_ratio(text):
        trusted_counts, raw_counts = (
            Counter(
                b
                for sample in distinct_texts
                for b in hash_to_buckets(sample or "", 997)
            )
            for distinct_texts in (set(good_texts), set(texts))
        )
        scale = trusted_counts.total() / raw_counts.total()
        buckets = hash_to_buckets(text or "", 997)
        return sum(
            math.log((trusted_counts[b] + 5) / (raw_counts[b] * scale + 5))
            / len(buckets)
            for b in buckets
        )

    docs = documents(spark, list(enumerate(texts)))
    trusted_df = docs.where(f"doc_id < {len(good_texts)}")
    model = fit_quality_model(trusted_df, docs, QualityModelConfig(997))
    actual = collect_sorted_rows(judge_quality(docs, model), "doc_id", "log_ratio")
    assert [ratio for _, ratio in actual] == pytest.approx(
        list(map(expected_log_ratio, texts))
    )
    passing_rows = [
        (n, text) for n, text in enumerate(texts) if text and text != junk_text
    ]
    assert collect_ids_and_texts(drop_low_quality(docs, model)) == to_multiset(
        passing_rows
    )


def test_caps_weight_of_duplicates_but_not_of_texts_sharing_a_passage(spark):
    texts = [
        f"{generate_prose(seed, 600)} {generate_prose(99, 12)}" for seed in range(30)
    ] + [generate_prose(30, 100)] * 70
    docs = documents(spark, list(enumerate(texts)))
    model = fit_quality_model(docs, docs, QualityModelConfig(97, family_share=0.05))
    counts = Counter(
        bucket for text in texts[:35] for bucket in hash_to_buckets(text, 97)
    )
    actual = [raw_count for _, raw_count in collect_sorted_rows(model, "bucket", "raw")]
    assert actual == pytest.approx([counts[bucket] for bucket in range(97)])


def test_keeps_near_duplicates_making_up_a_third_of_corpus(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    labels = Corpus(spark, data_dir).labels
    good_ids = {
        n
        for n, quality in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if quality == 1
    }
    words = next(
        text for n, text in rows if n in good_ids and 1000 < len(text or "") < 2000
    ).split(" ")
    for copy_index in range(len(rows) // 2):
        edit_positions = random.Random(copy_index).sample(range(len(words)), 3)
        edited_words = (
            str(copy_index) if i in edit_positions else word
            for i, word in enumerate(words)
        )
        rows.append((-1 - copy_index, f"{' '.join(edited_words)} {copy_index}"))
    docs = table(spark, "doc_id long, text string", rows)
    scored_df = judge_quality(
        docs.where("doc_id < 0"), fit_quality_model_from_labels(docs, labels)
    )
    assert set(collect_sorted_rows(scored_df, "kept")) == {(True,)}


def test_fitting_and_scoring_scan_input_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = table(
        spark,
        "doc_id long, text string",
        [(n, generate_prose(n % 4, 30)) for n in range(10)],
    )
    docs, labels = docs.mapInArrow(count_rows, docs.schema), docs.selectExpr(
        "doc_id", "1 AS quality"
    )
    judge_quality(docs, fit_quality_model_from_labels(docs, labels)).collect()
    assert rows_read.value == 30


def test_log_ratio_threshold_is_inclusive(spark):
    docs = documents(spark, [(1, generate_prose(0, 50))])
    model = make_constant_model(spark, -0.5)
    assert judge_quality(docs, model, QualityRules(least_log_ratio=-0.5)).first().kept
    assert (
        not judge_quality(docs, model, QualityRules(least_log_ratio=-0.499))
        .first()
        .kept
    )


@pytest.mark.parametrize("operator", [judge_quality, drop_low_quality, kept_verdicts])
def test_optimized_plan_computes_each_array_once(spark, data_dir, operator):
    result_df = operator(Corpus(spark, data_dir).documents, make_constant_model(spark))
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(fragment) for fragment in (r"\S+", "lower(", "arrays_zip(")] == [
        1,
        1,
        1,
    ]


def test_trusts_only_positively_labeled_documents(spark, either_plan):
    labels = [(6, 1), (6, 1), (4, 1), (2, 1), (7, 0), (5, None), (None, 1), (99, 1)]
    docs = documents(spark, make_edge_case_documents())
    model = fit_quality_model_from_labels(
        docs, table(spark, "doc_id long, quality int", labels), QualityModelConfig(97)
    )
    trusted_texts = {
        text for doc_id, text in make_edge_case_documents() if doc_id in (2, 4, 6)
    }
    counts = Counter(
        bucket for text in trusted_texts for bucket in hash_to_buckets(text, 97)
    )
    assert collect_sorted_rows(model, "bucket", "trusted") == [
        (bucket, counts[bucket]) for bucket in range(97)
    ]


def test_falls_back_to_statistics_without_trusted_documents(spark):
    docs = documents(spark, [(1, generate_prose(0, 50)), (2, "short")])
    empty_df = documents(spark, [])
    scored_df = judge_quality(docs, fit_quality_model(empty_df, docs))
    assert collect_sorted_rows(scored_df, "doc_id", "kept", "log_ratio") == [
        (1, True, 0.0),
        (2, False, 0.0),
    ]
    assert judge_quality(empty_df, fit_quality_model(empty_df, empty_df)).isEmpty()


def test_model_generalizes_to_held_out_labels(spark, data_dir):
    corpus = Corpus(spark, data_dir)
    docs, labels = corpus.documents, corpus.labels
    model = fit_quality_model_from_labels(docs, labels.where("doc_id % 2 = 0"))
    scored_df = judge_quality(docs, model)
    assert not any(
        keyword in get_physical_plan(scored_df)
        for keyword in ("Python", "Arrow", "Join")
    )
    held_out = scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in held_out if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False] > 0


def test_corpus_statistics_match_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    actual = queries.quality_verdicts(spark, data_dir).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (n, *plain.text_statistics(t)) for n, t in docs
    )
    assert not any(row.kept and row.base_failed for row in actual)
