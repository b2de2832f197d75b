import hashlib
import random

import pytest

from signalmine.llm import decontamination, queries
from signalmine.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, count_operator_output_rows

BENCHMARK_ITEM_WORDS = prose("item", 40, "cc").split()
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_ITEM_WORDS)),
    (10, " ".join(BENCHMARK_ITEM_WORDS[20:] + prose("more", 9).split())),
    (10, "Two, Texts!"),
    (None, "without an id"),
    (4, "one"),
    (4, "one"),
    (5, None),
    (6, "?!"),
    (7, "ha " * 30),
]


def make_contaminated_rows():
    texts = [
        f"{prose(start, 7)} {', '.join(BENCHMARK_ITEM_WORDS[start : start + length])}\n{prose(length, 7)}"
        for start in range(28)
        for length in (12, 13, 14)
    ]
    texts += [
        " ".join(BENCHMARK_ITEM_WORDS[:7]),
        " ".join(BENCHMARK_ITEM_WORDS[7:14]),
        "HA-" * 500,
        "ha " * 12,
    ]
    texts += [
        f"{prose(0, n)} {' '.join(BENCHMARK_ITEM_WORDS[:13])}"
        for n in (247, 248, 200_000)
    ]
    return [
        *enumerate(texts),
        *[(None, " ".join(BENCHMARK_ITEM_WORDS))] * 40,
        *EDGE_CASE_ROWS,
    ]


def expected_findings(rows, items, window=13):
    findings = brute_force.contamination([text for _, text in rows], items, window)
    return [
        (
            doc_id,
            n,
            [{"start": a, "stop": b} for a, b in hits],
            n_hit,
            ids,
            20 * n_hit >= n > 0,
        )
        for (doc_id, _), (n, hits, ids) in zip(rows, findings)
        for n_hit in [sum(b - a for a, b in hits)]
    ]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_findings_match_brute_force(salting_spark):
    docs = with_conflicting_columns(
        make_texts_df(salting_spark, make_contaminated_rows())
    )
    actual = find_contamination(docs, make_benchmark_df(salting_spark, BENCHMARK_ITEMS))
    assert_same_rows(
        actual, expected_findings(make_contaminated_rows(), BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("window", [4, 9])
def test_handles_hash_collisions_and_saturated_filter(spark, monkeypatch, window):
    monkeypatch.setattr(decontamination, "_LARGEST_FILTER_BITS", 64)
    rng = random.Random(window)
    # The two long words collide: they differ only in a byte that the candidate hash ignores.
    words = ["a", "b", "12345678x12345678", "12345678y12345678"][: 2 + 2 * (window < 5)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 25))) for _ in range(130)]
    rows = list(enumerate(texts[:120]))
    items = list(enumerate(texts[120:]))
    actual = find_contamination(
        make_texts_df(spark, rows), make_benchmark_df(spark, items), window
    )
    assert_same_rows(actual, expected_findings(rows, items, window))


def test_only_contaminated_rows_are_dropped(spark):
    rows = make_contaminated_rows()
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    clean = [
        row
        for row, finding in zip(rows, expected_findings(rows, BENCHMARK_ITEMS))
        if not finding[-1]
    ]
    actual = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert_same_rows(
        actual, [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in clean]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_texts_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    actual = find_contamination(
        make_texts_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert_same_rows(actual, expected_findings(EDGE_CASE_ROWS, []))


def test_sample_data_findings_match_brute_force(spark, larger_dir):
    rows = brute_force.read_table_rows(larger_dir, "documents", "doc_id", "text")
    items = brute_force.read_table_rows(larger_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            flagged,
        )
        for doc_id, n, _, n_hit, ids, flagged in expected_findings(rows, items)
    ]
    actual = assert_same_rows(
        queries.benchmark_contamination(spark, larger_dir), expected
    )
    assert any(row[-1] for row in actual)


@pytest.mark.parametrize("n_shared", [12, 20])
def test_scales_linearly_when_all_docs_and_items_share_a_phrase(
    salting_spark, tmp_path, n_shared
):
    def make_rows_with_phrase(n, lang):
        phrase = " ".join(BENCHMARK_ITEM_WORDS[:n_shared])
        return [
            (i, f"{prose(i, 5, lang)} {phrase} {prose(-i, 5, lang)}") for i in range(n)
        ]

    def count_processed_rows(n):
        def check_findings():
            tables = make_texts_df(salting_spark, rows), make_benchmark_df(
                salting_spark, items
            )
            assert_same_rows(
                find_contamination(*tables), expected_findings(rows, items)
            )

        rows = make_rows_with_phrase(n, "aa")
        items = make_rows_with_phrase(n, "bb")
        return count_operator_output_rows(
            salting_spark, tmp_path / str(n), check_findings
        )

    assert count_processed_rows(1200) < 5 * count_processed_rows(300)
