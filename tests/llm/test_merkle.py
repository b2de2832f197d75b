"""Test Merkle manifests against a recursive reference implementation, using synthetic documents."""

import pytest

from signalmine.llm import merkle
from signalmine.llm.merkle import (
    build_manifest,
    find_missing_documents,
    verify_documents,
)
from signalmine.llm.queries import manifest_audit
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.made_up_texts import (
    DOCUMENTS_DDL,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# The last two source names would sort in the opposite order in UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "a": 3,
    "B": 4,
    "c": 9,
    "d": 10,
    "hot": 250,
    "～": 1,
    "😀": 28,
}
EDGE_CASE_DOCS = [
    (key, text, None, "odd", None)
    for key, text in [*EDGE_CASE_ROWS, (1, "long " * 400_000)]
]


def documents(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009 - 50, f"{prose(i, 3)}\n{prose(i, 2, 'dd')}", "aa", source, i)
        for i, source in enumerate(sources)
    ]


def collect_by_position(manifest) -> list:
    return manifest.orderBy("position").collect()


def test_manifest_matches_hand_computed_hashes(spark):
    docs = [(key, "é", None, "s", -1) for key in (10, 9, 2, 1)]
    a, b, c, d = (sha256(f"{key}1:s-2:-12:é") for key in ("1:1", "1:2", "1:9", "2:10"))
    root = sha256(sha256(a + b + c) + sha256(d))
    actual = collect_by_position(
        build_manifest(spark.createDataFrame(docs, DOCUMENTS_DDL))
    )
    assert actual[1] == (2, "s", 1, b, root, root, [(a, c), ("", sha256(d))])
    assert actual[3] == (10, "s", 3, d, root, root, [("", ""), (sha256(a + b + c), "")])


def test_manifest_matches_brute_force_with_edge_cases_and_salted_joins(salting_spark):
    docs = documents(SOURCE_SIZES) + EDGE_CASE_DOCS
    docs_df = with_conflicting_columns(
        salting_spark.createDataFrame(docs, DOCUMENTS_DDL)
    )
    docs_df = docs_df.selectExpr(
        "*", "1 AS tree", "2 AS digest", "3 AS position", "4 AS leaf"
    )
    manifest = build_manifest(docs_df)
    assert collect_by_position(manifest) == brute_force.build_merkle_manifest(docs)
    verification_df = verify_documents(docs_df, manifest).select("doc_id", "verified")
    assert_same_rows(verification_df, [(doc[0], True) for doc in docs])


def test_join_count_is_logarithmic_in_tree_depth(spark, monkeypatch):
    jumps, original_jump = [], merkle._jump

    def spy_jump(nodes, inner):
        jumps.append("leaf" in nodes.columns)
        return original_jump(nodes, inner)

    monkeypatch.setattr(merkle, "_jump", spy_jump)
    docs = documents({"deep": 600, "a": 1, "b": 2, "c": 64, "d": 65})
    actual = collect_by_position(
        build_manifest(spark.createDataFrame(docs, DOCUMENTS_DDL), arity=2)
    )
    assert actual == brute_force.build_merkle_manifest(docs, arity=2)
    assert max(len(row.proof) for row in actual) == 13 and sum(jumps) == 4


def test_audit_detects_change_to_any_field(spark):
    published = documents({"a": 8, "b": 1, None: 4})
    received = [list(doc) for doc in published]
    changes = [
        (1, published[0][1].replace("\n", "")),
        (1, None),
        (2, ""),
        (3, "b"),
        (4, None),
    ]
    for doc, (field, value) in zip(received, changes):
        doc[field] = value
    dfs = (spark.createDataFrame(docs, DOCUMENTS_DDL) for docs in (published, received))
    expected = brute_force.audit_merkle_manifest(published, received)
    actual = assert_same_rows(manifest_audit(*dfs), expected)
    assert sum(not row[-1] for row in actual) == len(changes)


def test_single_leaf_is_root_and_unknown_rows_fail_verification(spark):
    known = (5, None, None, None, None)
    unknown = (6, None, None, None, None)
    leaf = sha256("1:5----")
    manifest = build_manifest(spark.createDataFrame([known], DOCUMENTS_DDL))
    verification_df = verify_documents(
        spark.createDataFrame([known, known, unknown], DOCUMENTS_DDL), manifest
    )
    entry = (5, None, 0, leaf, leaf, leaf, [], leaf, True)
    assert_same_rows(verification_df, [entry, entry, (6, *[None] * 7, False)])


def test_forged_manifest_fails_against_trusted_root(spark):
    forged = (2, "forged", None, None, None)
    forged_leaf = sha256("1:2---6:forged")
    published = [
        (1, f"<{forged_leaf}>", None, None, None),
        (2, "true", None, None, None),
    ]
    manifest = build_manifest(spark.createDataFrame(published, DOCUMENTS_DDL))
    first_entry, _ = collect_by_position(manifest)
    # One forgery declares its own root. The other uses the hash embedded in the first row's text.
    forged_proof = [("1:1---66:<", ">"), *first_entry.proof]
    received_df = spark.createDataFrame([published[0], forged], DOCUMENTS_DDL)
    for root, proof in [(forged_leaf, []), (first_entry.root, forged_proof)]:
        entries = [first_entry, (2, None, 1, forged_leaf, root, root, proof)]
        forged_manifest = spark.createDataFrame(entries, manifest.schema)
        verification_df = verify_documents(
            received_df, forged_manifest, trusted_root=first_entry.root
        )
        expected = [(1, first_entry.root, True), (2, root, False)]
        assert_same_rows(
            verification_df.select("doc_id", "folded_root", "verified"), expected
        )


def test_dropped_and_altered_rows_are_reported_missing(spark):
    unchanged, dropped, altered, duplicate = [
        (key, "a", None, None, None) for key in (1, 2, 3, None)
    ]
    published_df = spark.createDataFrame(
        [unchanged, dropped, altered, *[duplicate] * 3], DOCUMENTS_DDL
    )
    manifest = build_manifest(published_df)
    received_df = spark.createDataFrame(
        [unchanged, unchanged, (3, "", None, None, None), duplicate], DOCUMENTS_DDL
    )
    leaves = {2: "1:2---1:a", 3: "1:3---1:a", None: "----1:a"}
    expected = [(key, sha256(leaves[key]), n) for key, n in [(2, 1), (3, 1), (None, 2)]]
    assert_same_rows(
        find_missing_documents(with_conflicting_columns(received_df), manifest),
        expected,
    )
    assert find_missing_documents(published_df, manifest).isEmpty()
    assert find_missing_documents(published_df.limit(0), manifest).count() == 4
    assert find_missing_documents(published_df, manifest.limit(0)).isEmpty()


def test_handles_empty_input_and_rejects_invalid_arity(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_DDL)
    assert manifest_audit(empty_df, empty_df).collect() == []
    with pytest.raises(ValueError):
        build_manifest(empty_df, arity=1)
