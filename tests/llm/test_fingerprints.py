import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from signalmine.llm import fingerprints, hamming
from signalmine.llm.fingerprints import (
    find_close_pairs,
    count_neighbours,
    weighted_simhash,
)
from signalmine.llm.queries import edit_report
from tests.llm.brute_force import sha256
from tests.llm.made_up_texts import (
    EDGE_CASE_ROWS,
    make_clustered_fingerprints,
    prose,
    make_texts_df,
)
from tests.support import assert_same_rows

# The small values share three of four blocks, which forces their runs to be split repeatedly.
VALUES = [*make_clustered_fingerprints(random.Random(0), 5, 400), *range(0, 3000, 7)]
VALUES = sorted(map(hamming.signed, VALUES))


def distance(a: int, b: int) -> int:
    return ((a ^ b) & hamming.ALL_BITS).bit_count()


def signed_votes(text: str | None) -> int:
    votes = [0] * 64
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    for word, n in Counter(words).items():
        weight = round(min(len(word), 16) * (1 + math.log(n)))
        for bit in range(64):
            votes[bit] += weight if xxh3_64_intdigest(word) >> bit & 1 else -weight
    return hamming.signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_weighted_simhash_matches_reference(spark):
    long_text = " ".join(map(str, range(40_000)))
    rows = [
        *((i, prose(i, 10 * i)) for i in range(20)),
        (20, "tied vote"),
        (21, long_text),
    ]
    actual = make_texts_df(spark, rows + EDGE_CASE_ROWS).select(
        "doc_id", weighted_simhash("text")
    )
    assert_same_rows(
        actual, [(doc_id, signed_votes(text)) for doc_id, text in rows + EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(("radius", "longest_run"), [(3, 1024), (3, 40), (0, 1)])
def test_each_close_pair_is_found_exactly_once(spark, radius, longest_run):
    input_df = spark.createDataFrame(
        zip([*VALUES, *VALUES[:50], None]), "fingerprint long"
    )
    expected = [
        (a, b, distance(a, b))
        for a, b in combinations(VALUES, 2)
        if distance(a, b) <= radius
    ]
    assert_same_rows(find_close_pairs(input_df, radius, longest_run), expected)


def test_run_lengths_do_not_exceed_limit(spark):
    distinct_df = spark.createDataFrame(
        [(v, 1) for v in VALUES], "fingerprint long, copies long"
    )
    run_lengths = (
        fingerprints._build_sorted_tables(distinct_df, 1, 40)
        .groupBy("table", "key")
        .count()
    )
    assert run_lengths.agg(F.max("count")).first()[0] <= 40


def test_count_neighbours_includes_duplicates_and_preserves_other_columns(
    salting_spark,
):
    values = [*VALUES, *[VALUES[9]] * 400]
    rows = [(value, "a", "b", "c") for value in [*values, None]]
    schema = "fingerprint long, near string, row string, n_neighbours string"
    expected = [
        (a, "a", "b", sum(distance(a, b) <= 2 for b in values) - 1) for a in values
    ]
    actual = count_neighbours(salting_spark.createDataFrame(rows, schema), 2, 300)
    assert_same_rows(actual, [*expected, (None, "a", "b", 0)])


def test_empty_input_returns_no_neighbours_or_pairs(spark):
    empty_df = make_texts_df(spark, []).select(
        weighted_simhash("text").alias("fingerprint")
    )
    assert count_neighbours(empty_df).count() == find_close_pairs(empty_df).count() == 0


def test_edit_report_matches_reference(spark):
    texts = [
        *(prose(i % 15, 40) for i in range(20)),
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    edited_texts = [text and f"{text[:-20]} {prose('edit', 4)}" for text in texts]
    rows = [
        (i, i, *pair, (i + 1) % len(texts))
        for i, pair in enumerate(zip(texts, edited_texts))
    ]
    simhashes = list(map(signed_votes, texts))
    expected = []
    for i, _, text, edited, next_key in rows:
        simhash, other_hashes = simhashes[i], (
            signed_votes(edited),
            simhashes[next_key],
        )
        hex_hashes = (
            f"{value & hamming.ALL_BITS:016x}" for value in (simhash, other_hashes[0])
        )
        similarities = (1 - distance(simhash, other) / 64 for other in other_hashes)
        n_neighbours = sum(distance(simhash, other) <= 3 for other in simhashes) - 1
        expected.append(
            (
                i,
                len(text or ""),
                sha256(edited or ""),
                *hex_hashes,
                *similarities,
                n_neighbours,
            )
        )
    schema = "doc_id long, key long, text string, edited string, next_key long"
    assert_same_rows(edit_report(spark.createDataFrame(rows, schema)), expected)
