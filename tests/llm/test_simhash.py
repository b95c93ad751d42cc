"""Test SimHash grouping against brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from kerbscope.llm import queries
from kerbscope.llm.bit_planes import find_close_pairs
from kerbscope.llm.simhash import (
    SimHashConfig,
    bucket_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.helpers import table
from tests.llm import plain
from tests.llm.samples import (
    to_multiset,
    documents,
    collect_ids_and_texts,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)


def make_clustered_fingerprints(count: int, max_flips: int) -> list[int]:
    """Generate signed 64-bit fingerprints, most within `max_flips` bits of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return [fp - (fp >> 63 << 64) for fp in dict.fromkeys(fingerprints)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31, 63])
def test_finds_exactly_the_pairs_within_hamming_radius(radius):
    fingerprints = make_clustered_fingerprints(200, 6) + [0]
    starts, stops = np.random.default_rng(0).integers(
        0, len(fingerprints) + 1, (2, len(fingerprints))
    )
    batches = find_close_pairs(np.array(fingerprints), starts, stops, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(starts[i], stops[i])
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize(("prints", "tables"), [(10, 4), (10**9, 10), (10**11, 20)])
def test_bucket_masks_tolerate_any_three_bit_flips(prints, tables):
    masks = bucket_masks(3, prints)
    assert len(masks) == tables
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("tile", [7, 8192])
def test_connected_components_are_independent_of_tile_size(spark, tile):
    fingerprints = make_clustered_fingerprints(400, 5)
    fingerprints_df = table(spark, "print long", [(fp,) for fp in fingerprints])
    components = {fp: {fp} for fp in fingerprints}
    for src, dst in link_fingerprints(
        fingerprints_df, SimHashConfig(tile=tile)
    ).collect():
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    assert set(map(frozenset, components.values())) == plain.groups(
        set(fingerprints), 3
    )


def test_dense_group_produces_few_edges_per_member(spark):
    assert link_fingerprints(spark.range(1024).toDF("print")).count() < 4 * 1024


def test_groups_and_deduplicates_edge_cases_and_near_duplicates(spark, either_plan):
    text = generate_prose(9, 900)
    rows = (
        make_edge_case_documents()
        + [(100 + n, text) for n in range(20)]
        + [(None, text.upper())]
    )
    rows += [(50 + n, f"{text} copy{n}") for n in range(6)]
    rows += [(60, "ONE"), (61, "a b"), (62, "b a")]
    docs = documents(spark, rows)
    expected = plain.simhash_rows(rows)
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(expected)
    assert {group for doc_id, _, group in expected if doc_id in (55, 119)} == {50}

    deduplicated = collect_ids_and_texts(drop_near_duplicates(docs))
    assert deduplicated == to_multiset(
        {row for row, group_row in zip(rows, expected) if group_row[0] == group_row[2]}
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_corpus_groups_match_brute_force(spark, data_dir):
    expected = plain.simhash_rows(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(expected)
