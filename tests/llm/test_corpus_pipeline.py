"""Test that each pipeline stage affects only the documents it targets."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.helpers import table
from tests.llm import plain
from tests.llm.samples import (
    to_multiset,
    documents,
    collect_ids_and_texts,
    generate_prose,
)

# All texts and the embedded credential are synthetic.
BENCHMARK_PASSAGE = generate_prose(999, 40)
CLEAN_DOCS = [(n, generate_prose(n, 300)) for n in range(30)] + [
    (None, generate_prose(30, 200)),
    (31, generate_prose(31, 9000)),
]
LOW_QUALITY_DOCS = [
    (40, None),
    (41, ""),
    (42, "again " * 50),
    (43, generate_prose(43, 300).replace(" ", " | ")),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (50, CLEAN_DOCS[1][1]),
    (51, CLEAN_DOCS[-1][1] + " more"),
    (None, CLEAN_DOCS[2][1]),
]
CONTAMINATED_DOCS = [
    (60, f"{generate_prose(60, 100)} {BENCHMARK_PASSAGE} {generate_prose(61, 100)}")
]
SECRET_TEMPLATE = (
    generate_prose(70, 100) + ' password = "{}" ' + generate_prose(71, 100)
)
ALL_DOCS = [
    *CLEAN_DOCS,
    *LOW_QUALITY_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    (70, SECRET_TEMPLATE.format("x" * 20)),
]
EXPECTED_DOCS = [*CLEAN_DOCS, (70, SECRET_TEMPLATE.format("[REDACTED]"))]


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = table(
        spark, "doc_id long, quality int", [(n, 1) for n in range(20)] + [(43, 0)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = table(spark, "item_id long, text string", [(1, BENCHMARK_PASSAGE)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def assert_packed_pieces_match(packed_df, rows, ids_of):
    assert to_multiset(packed_df.select("doc_id", "piece", "ids_crc32")) == to_multiset(
        (doc_id, piece_index, plain.checksum(ids))
        for doc_id, text in rows
        for piece_index, _, ids in plain.split_into_pieces([*ids_of(text), 2], 1024)
    )


def test_each_stage_affects_only_targeted_documents(spark, folder, ids_of):
    docs_df = documents(spark, ALL_DOCS)
    expected = to_multiset(ALL_DOCS)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    for stage, removed_docs in zip(
        stages, [LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS]
    ):
        expected -= to_multiset(removed_docs)
        assert collect_ids_and_texts(stage(spark, docs_df, folder)) == expected
        docs_df = documents(spark, list(expected.elements()))
    assert collect_ids_and_texts(stages[3](spark, docs_df, folder)) == to_multiset(
        EXPECTED_DOCS
    )
    assert_packed_pieces_match(
        stages[4](spark, documents(spark, EXPECTED_DOCS), folder), EXPECTED_DOCS, ids_of
    )


@pytest.mark.parametrize(("given", "left"), [(ALL_DOCS, EXPECTED_DOCS), ([], [])])
def test_end_to_end_run_packs_remaining_documents(spark, folder, ids_of, given, left):
    table(spark, "doc_id long, text string", given).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed_df, rerun_df = (
        corpus_pipeline.run(spark, folder, f"{folder}/out") for _ in range(2)
    )
    assert_packed_pieces_match(packed_df, left, ids_of)
    assert packed_df.inputFiles() == rerun_df.inputFiles()


def test_heavily_duplicated_unlabelled_text_is_kept_once(spark, folder, ids_of):
    unique_docs = [(n, generate_prose(n, 300)) for n in range(40)]
    duplicates = [(100 + n, generate_prose(100, 300)) for n in range(20)]
    docs_df = table(spark, "doc_id long, text string", unique_docs + duplicates)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    assert_packed_pieces_match(
        corpus_pipeline.run(spark, folder, f"{folder}/out"),
        [*unique_docs, duplicates[0]],
        ids_of,
    )


def test_rerun_resumes_from_failed_stage_and_detects_new_input(
    spark, folder, monkeypatch
):
    calls = []
    text_exprs = iter(["raise_error('cut short')", "upper(text)", "upper(text)"])

    def first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        return docs_df

    def second_stage(spark, docs_df, sf_dir):
        calls.append("second")
        return docs_df.selectExpr(
            "doc_id", f"IF(doc_id = 1, text, {next(text_exprs)}) AS text"
        )

    def append_documents(*rows):
        docs_df = table(spark, "doc_id long, text string", rows)
        docs_df.write.parquet(f"{folder}/documents.parquet", mode="append")

    def run_pipeline():
        return to_multiset(corpus_pipeline.run(spark, folder, f"{folder}/out"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    append_documents((1, "a"), (2, "b"))
    with pytest.raises(Exception, match="cut short"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == to_multiset([(1, "a"), (2, "B")])
    append_documents((3, "c"))
    assert run_pipeline() == to_multiset([(1, "a"), (2, "B"), (3, "C")])
    assert calls == ["first", "second", "second", "first", "second"]
