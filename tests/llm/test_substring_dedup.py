import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from signalmine.llm import queries, substring_dedup
from signalmine.llm.substring_dedup import find_repeats, remove_repeats
from signalmine.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@settings(max_examples=150, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(8, 70), st.integers(1, 4))
def test_suffixes_are_sorted_by_bucket_and_prefix(rng, depth, n_buckets):
    phrases = [bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 40))) for _ in range(3)]
    data = b"".join(rng.choices(phrases, k=120)) + bytes(depth)
    positions = np.arange(len(data) - depth + 1)
    buckets = np.array([rng.randrange(n_buckets) for _ in positions])
    order, tied = sort_suffixes(
        np.frombuffer(data, np.uint8), positions, buckets, depth
    )
    keys = [(buckets[i], data[i : i + depth]) for i in order]
    assert sorted(order) == list(positions) and keys == sorted(keys)
    assert list(tied) == [False, *(a == b for a, b in zip(keys, keys[1:]))]


def make_duplicate_substring_rows():
    passage = prose("passage", 60, "cc")
    line = prose("line", 22)
    at_threshold = prose("edge", 80)[:200]
    below_threshold = prose("short", 80)[:199]
    texts = [prose(i, 90, "bb") for i in range(20)]
    texts += [
        texts[0],
        texts[1][:-30] + "changed",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
    ]
    texts += [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "a" * 200,
        "b" * 201,
        "xyz" * 30_000,
    ]
    texts += [f"{prose(i, 40)} {passage} {prose(-i, 40)}" for i in range(100, 160)]
    texts += [f"{prose(i, 40)} {line} {prose(-i, 40)}" for i in range(200, 260)]
    texts += [
        prose("long", 30_000, "dd") + passage,
        prose("own", 50) + "|" + prose("own", 50),
    ]
    full_text = prose("halves", 80)[:300]
    return [
        *enumerate([*texts, full_text, full_text[:150], full_text[150:]]),
        *[(None, prose(0, 70))] * 2,
    ]


@pytest.mark.parametrize(
    ("min_bytes", "bucket_size"), [(200, 1 << 16), (200, 150), (21, 30)]
)
def test_repeats_match_brute_force(salting_spark, min_bytes, bucket_size):
    rows = make_duplicate_substring_rows() + EDGE_CASE_ROWS
    docs = with_conflicting_columns(make_texts_df(salting_spark, rows))
    actual = find_repeats(docs.withColumn("repeats", lit(7)), min_bytes, bucket_size)
    spans = brute_force.repeats([text for _, text in rows], min_bytes)
    expected = [
        (
            *row,
            *["mine"] * len(CONFLICTING_COLUMNS),
            [{"start": a, "stop": b} for a, b in doc_spans],
        )
        for row, doc_spans in zip(rows, spans)
    ]
    assert_same_rows(actual, expected)


def test_line_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    sizes = []
    original_unique_windows = substring_dedup._unique_windows

    def spy_unique_windows(segments, min_bytes, bucket_size):
        window_count = F.sum(octet_length("data") - min_bytes + 1)
        sizes.extend(
            size for _, size in segments.groupBy("bucket").agg(window_count).collect()
        )
        return original_unique_windows(segments, min_bytes, bucket_size)

    monkeypatch.setattr(substring_dedup, "_unique_windows", spy_unique_windows)
    rows = [
        (i, f"{prose(i, 30)} {prose('line', 26)} {prose(-i, 30)}")
        for i in range(1, 400)
    ]
    find_repeats(make_texts_df(spark, rows), bucket_size=500)
    assert sum(sizes) > 20_000 and max(sizes) <= 500


def test_remove_repeats_preserves_utf8_boundaries_and_nulls(spark):
    shared = "".join(random.Random(0).choices("abcdef", k=220))
    rows = [
        (1, f"é{shared}é one"),
        (2, f"ĩ{shared}è two"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeats(
        make_texts_df(spark, rows), drop_emptied=True
    ).select("doc_id", "text")
    assert sorted(collect_rows(deduplicated_df)) == [
        (1, " one"),
        (2, " two"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(make_texts_df(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = brute_force.read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force.repeats([text for _, text in rows], 200)
    ):
        data = text.encode()
        deduplicated = bytearray(data)
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
