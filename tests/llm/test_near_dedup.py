import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmine.graph.components import connected_components
from signalmine.llm import hamming, near_dedup, queries
from signalmine.llm.bk_tree import BKTree
from signalmine.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_clustered_fingerprints,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    component = brute_force.hamming_components(fingerprints, 2)
    members = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        members[component[fingerprint]].append(doc_id)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min((i for i in ids if i is not None), default=None),
            len(ids),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        for ids in [members[component[fingerprint]]]
    ]


def make_near_duplicate_rows():
    base = prose("base", 1500).split()
    edits = [" ".join([*base[:i], "EDIT", *base[i + 2 :]]) for i in range(0, 1400, 35)]
    texts = [*(prose(i, 60) for i in range(40)), *edits, *[prose(1, 60).upper()] * 30]
    return [*enumerate([*texts, prose("long", 70_000), "two words"]), *EDGE_CASE_ROWS]


@settings(max_examples=60, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(0, 6))
def test_bk_tree_search_returns_exactly_the_fingerprints_within_radius(rng, radius):
    fingerprints = make_clustered_fingerprints(rng, 3, 120)
    tree = BKTree.build(np.array(fingerprints[::2], np.uint64))
    actual = [
        (fingerprints[probe], int(tree.nodes[node]))
        for level in tree.search(np.array(fingerprints, np.uint64), radius)
        for probe, node in zip(*level)
    ]
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints[::2]
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(("session", "radius"), [("spark", 2), ("salting_spark", 3)])
def test_sharding_skewed_cells_preserves_connected_components(request, session, radius):
    fingerprints = make_clustered_fingerprints(random.Random(1), 2, 900)
    fingerprints = sorted(
        {*fingerprints, *random.Random(2).sample(range(1 << 16), 300)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = request.getfixturevalue(session).createDataFrame(
        zip(signed), "fingerprint long"
    )
    trees = near_dedup._build_shard_trees(df, len(fingerprints), radius, 16).collect()
    assert (
        max(tree.shard for tree in trees) > 1
        and max(len(tree.nodes) for tree in trees) < 48
    )

    edges = materialize(
        near_dedup.link_fingerprints(df, len(fingerprints), radius, 16), "links"
    )
    actual = defaultdict(set)
    expected = defaultdict(set)
    for node, component, _ in collect_rows(connected_components(edges)):
        actual[component].add(node & hamming.ALL_BITS)
    for fingerprint, component in brute_force.hamming_components(
        fingerprints, radius
    ).items():
        expected[component].add(fingerprint)
    non_singletons = [
        sorted(members) for members in expected.values() if len(members) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(non_singletons)


def test_groups_match_brute_force(salting_spark):
    docs = with_conflicting_columns(
        make_texts_df(salting_spark, make_near_duplicate_rows())
    )
    groups = near_dedup.find_near_duplicate_groups(docs)
    groups = groups.withColumn("fingerprint", hamming.to_hex("fingerprint"))
    rows = assert_same_rows(groups, expected_groups(make_near_duplicate_rows()))
    assert (
        len({fingerprint for _, fingerprint, component, _ in rows if component == 40})
        > 1
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_rows()
    deduplicated_df = near_dedup.drop_near_duplicates(
        with_conflicting_columns(make_texts_df(spark, rows))
    )
    canonical_rows = {
        row for row, group in zip(rows, expected_groups(rows)) if row[0] == group[2]
    }
    assert_same_rows(
        deduplicated_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in canonical_rows],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_dedup.find_near_duplicate_groups(make_texts_df(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, larger_dir):
    rows = brute_force.read_table_rows(larger_dir, "documents", "doc_id", "text")
    assert_same_rows(queries.near_duplicates(spark, larger_dir), expected_groups(rows))
