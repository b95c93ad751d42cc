"""Test incremental Merkle witnesses against a reference that builds the full tree."""

from __future__ import annotations

import pytest

from kerbscope.llm.corpus import Corpus
from kerbscope.llm.manifest import (
    LEAF_FIELDS,
    MerkleTreeShape,
    audit_texts,
    build_manifest,
    folded_root,
    proof_hash,
    verify_documents,
)
from kerbscope.llm.witnesses import IncrementalTree
from kerbscope.operators.frames import assign
from kerbscope.session import session_conf
from tests.helpers import collect_sorted_rows, table
from tests.llm import plain
from tests.llm.samples import (
    to_multiset,
    make_edge_case_documents,
    read_table_rows,
    add_conflicting_columns,
)

SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LEAF_FIELDS.items())


def documents(spark, rows):
    return add_conflicting_columns(table(spark, SCHEMA, rows).repartition(3))


def collect_manifest(docs, *shape):
    rows = build_manifest(docs, *shape).collect()
    return to_multiset((*row[:-1], tuple(map(tuple, row.witness))) for row in rows)


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_incremental_root_and_witnesses_match_full_tree(arity):
    for size in range(1, 90):
        leaves = [plain.sha256(str(i)) for i in range(size)]
        tree, witnesses = IncrementalTree(arity), [[] for _ in leaves]
        for leaf, witness in zip(leaves, witnesses):
            tree.append(leaf, witness)
        root = tree.close()
        steps = [
            [(step["before"], step["after"]) for step in witness]
            for witness in witnesses
        ]
        assert (root, steps) == plain.merkle_tree(leaves, arity)


def test_partial_witness_updates_when_sibling_subtree_completes():
    tree, witness = IncrementalTree(2), []
    tree.append("a", witness)
    tree.append("b")
    tree.append("c")
    assert [step["after"] for step in witness] == ["b", ""]
    tree.append("d")
    assert [step["after"] for step in witness][:2] == ["b", plain.sha256("cd")]


def test_manifest_matches_hand_computed_hashes(spark):
    first_leaf = plain.sha256("1:11:s-1:12:é")
    second_leaf = plain.sha256("1:21:s0:--")
    root = plain.sha256(first_leaf + second_leaf)
    manifest_df = build_manifest(
        documents(spark, [(2, "s", "", None, None), (1, "s", None, 1, "é")])
    )
    assert collect_sorted_rows(
        manifest_df.selectExpr("doc_id", "leaf", "subroot", "root", proof_hash())
    ) == [
        (1, first_leaf, root, root, plain.sha256(second_leaf)),
        (2, second_leaf, root, root, plain.sha256(first_leaf)),
    ]


def test_handles_edge_cases_and_skewed_source_across_block_tiers(spark, either_plan):
    rows = [
        (doc_id, None, "en", None, text) for doc_id, text in make_edge_case_documents()
    ]
    # The last two sources would sort in the opposite order by UTF-16 code unit.
    for source, size in [
        ("", 1),
        ("nine", 9),
        ("ten", 10),
        ("hot", 83),
        ("￮", 2),
        ("😀", 3),
    ]:
        rows += [(7 * i - 20, source, None, i, "text") for i in range(size)]
    rows += [(1, f"single {i}", "en", 0, "") for i in range(4)]
    rows += [(5, "copies", "en", 4, "same")] * 30
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_manifest(
            documents(spark, rows), MerkleTreeShape(block_levels=2)
        )
    assert actual == to_multiset(plain.manifest_rows(rows))


def test_handles_single_row_and_empty_input(spark):
    row = (1, "s", "en", 1, "x")
    leaf = plain.merkle_leaf(row)
    assert collect_manifest(documents(spark, [row])) == to_multiset(
        [(1, "s", leaf, leaf, leaf, ())]
    )
    assert build_manifest(documents(spark, [])).isEmpty()


def test_audit_fails_only_modified_texts(spark):
    rows = [
        (n, f"s{n % 2}", "en", 3, text)
        for n, text in enumerate(["a\nb", "ab", None, "", "c"])
    ]
    received_expr = r"IF(doc_id = 3, NULL, replace(text, '\n', ''))"
    audited_df = audit_texts(
        assign(table(spark, SCHEMA, rows), received_text=received_expr)
    )
    expected = [(0, False), (1, True), (2, True), (3, False), (4, True)]
    assert collect_sorted_rows(audited_df, "doc_id", "verified") == expected


def test_saved_manifest_verifies_rows_only_against_its_own_root(spark, tmp_path):
    rows = [(doc_id, f"s{doc_id % 3}", "en", 4, "text") for doc_id in range(20)]
    build_manifest(documents(spark, rows), MerkleTreeShape(2)).write.parquet(
        str(tmp_path / "manifest")
    )
    saved_df = spark.read.parquet(str(tmp_path / "manifest"))
    root = plain.manifest_rows(rows, 2)[0][4]
    forged_row = (2, "s2", "de", 4, "text")
    tampered_df = assign(
        saved_df, leaf=f"IF(doc_id = 2, '{plain.merkle_leaf(forged_row)}', leaf)"
    )
    received_df = documents(
        spark, [rows[0], rows[0], (1, "s1", "en", 4, "Text"), forged_row, (None,) * 5]
    )
    expected = [(None, False), (0, True), (0, True), (1, False), (2, False)]
    assert (
        collect_sorted_rows(verify_documents(received_df, tampered_df, root))
        == expected
    )
    assert (
        verify_documents(received_df, saved_df, "00" * 32).where("verified").isEmpty()
    )


def test_rejects_leaf_hash_embedded_in_document_text(spark):
    # Simulated forgery: a corpus document contains the leaf hash of a document outside the corpus.
    external_row = (9, "s", "en", 5, "alien")
    embedded_leaf = plain.merkle_leaf(external_row)
    rows = [(1, "s", "en", 69, f"see {embedded_leaf}."), (2, "s", "en", 4, "text")]
    manifest_df = build_manifest(documents(spark, rows))
    root = plain.manifest_rows(rows)[0][4]
    step_expr = "named_struct('before', '1:11:s2:en2:6969:see ', 'after', '.')"
    forged_df = assign(
        manifest_df.where("doc_id = 1"),
        leaf=f"'{embedded_leaf}'",
        witness=f"array_prepend(witness, {step_expr})",
    )
    assert collect_sorted_rows(forged_df.selectExpr(folded_root("leaf"))) == [(root,)]
    result_df = verify_documents(
        documents(spark, [*rows, external_row]), manifest_df.union(forged_df), root
    )
    assert collect_sorted_rows(result_df) == [(1, True), (2, True), (9, False)]


def test_corpus_manifest_matches_brute_force(spark, data_dir):
    expected = plain.manifest_rows(read_table_rows(data_dir, "documents", *LEAF_FIELDS))
    assert collect_manifest(Corpus(spark, data_dir).documents) == to_multiset(expected)
