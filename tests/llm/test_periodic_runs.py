"""Test repeated-word run detection against a brute-force search of all periods, using synthetic texts."""

import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmine.llm import tandem_repeats
from signalmine.llm.periodic_runs import find_periodic_runs
from signalmine.llm.queries import periodic_run_report
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

REPEAT_PATTERNS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)), max_size=6
)
SEQUENCES = st.tuples(REPEAT_PATTERNS, st.integers(1, 3)).map(
    lambda drawn: [
        symbol for unit, n_repeats in drawn[0] for symbol in unit * n_repeats
    ]
    * drawn[1]
)


def compute_run_tuples(symbols) -> list[tuple[int, int, int]]:
    start, stop, period = tandem_repeats.find_runs(np.array([*symbols, -1]))
    return list(zip(start.tolist(), (stop - start).tolist(), period.tolist()))


def looping_text(seed: int) -> str:
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 5)):
        unit = rng.choices(
            ["a", "A", "b", "é", "a\xa0b"], k=rng.randint(1, 4)
        ) * rng.randint(1, 7)
        words += (unit + prose(seed, rng.randint(0, 2)).split()) * rng.choice(
            [1, 1, 4, 5]
        )
    return "".join(
        word + rng.choice([" ", "\n", "\t ", "\r\n", "\x0b", "\x0c"]) for word in words
    )


@settings(max_examples=300, deadline=None)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, -1]
    suffixes, ranks = tandem_repeats.suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert ranks[suffixes].tolist() == list(range(len(symbols)))
    lcp_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(suffixes)
    ]
    assert tandem_repeats.lcp_array(np.array(symbols), suffixes, ranks).tolist() == [
        0,
        *lcp_lengths,
        0,
    ]


@settings(max_examples=1000, deadline=None)
@given(SEQUENCES | st.lists(st.integers(0, 1), max_size=80))
def test_every_run_is_found_once_with_its_smallest_period(symbols):
    assert compute_run_tuples(symbols) == brute_force.periodic_runs(symbols, 2, 2)


def test_fibonacci_word_matches_brute_force_with_small_batches(monkeypatch):
    monkeypatch.setattr(tandem_repeats, "_ITEMS_PER_STEP", 50)
    monkeypatch.setattr(tandem_repeats, "_SEARCHES_PER_STEP", 50)
    previous, word = [0], [0, 1]
    while len(word) < 2000:
        previous, word = word, word + previous
    assert compute_run_tuples(word) == brute_force.periodic_runs(word, 2, 2)


def test_memory_scales_linearly_for_single_repeated_word(monkeypatch):
    monkeypatch.setattr(tandem_repeats, "_SEARCHES_PER_STEP", 256)

    def measure_bytes_per_word(n: int) -> float:
        tracemalloc.start()
        try:
            assert compute_run_tuples([0] * n) == [(0, n, 1)]
            return tracemalloc.get_traced_memory()[1] / n
        finally:
            tracemalloc.stop()

    assert measure_bytes_per_word(1 << 17) < 1.1 * measure_bytes_per_word(1 << 12)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (20, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rows = [*enumerate(map(looping_text, range(150))), *EDGE_CASE_ROWS]
    actual = find_periodic_runs(make_texts_df(spark, rows), *limits).collect()
    assert_same_rows([row[:2] for row in actual], rows)
    for row in actual:
        words = brute_force.split_on_whitespace(row.text)
        runs = brute_force.periodic_runs(words, *limits)
        assert row[2:] == (len(words), runs, brute_force.collapsed(words, runs))
    assert sum(len(row.runs) > 1 for row in actual) > 30


def test_runs_match_hand_computed_examples(spark):
    expected_by_text = {
        "go go go go go": ([], "go go go go go"),
        "go go go go go go on": ([(0, 6, 1)], "go on"),
        "x a b a b a b a b a y": ([(1, 9, 2)], "x a b y"),
        "a a a a a a b a b a b a b": ([(0, 6, 1), (5, 8, 2)], "a b"),
    }
    for row in find_periodic_runs(
        make_texts_df(spark, list(enumerate(expected_by_text)), 1)
    ).collect():
        assert (row.runs, row.collapsed) == expected_by_text[row.text]


def test_runs_do_not_cross_document_boundaries(spark):
    actual = find_periodic_runs(
        make_texts_df(spark, [(1, "ha ha ha")] * 40, 1)
    ).collect()
    assert [(row.runs, row.collapsed) for row in actual] == [([], "ha ha ha")] * 40


def test_finds_runs_in_very_long_texts(spark):
    unit = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, "ha " * 400_000 + "end ha"), (2, f"first {f'{unit} ' * 4}last")]
    actual = sorted(
        find_periodic_runs(make_texts_df(spark, rows)).drop("text").collect()
    )
    assert actual[0] == (1, 400_002, [(0, 400_000, 1)], "ha end ha")
    assert actual[1] == (2, 200_002, [(1, 200_000, 50_000)], f"first {unit} last")


def test_report_breaks_length_ties_by_earliest_run(spark):
    rows = [
        *enumerate(map(looping_text, range(60))),
        (99, "a b " * 4 + "c " * 8),
        *EDGE_CASE_ROWS,
    ]
    tokenized = [
        (doc_id, brute_force.split_on_whitespace(text)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, *brute_force.summarize_runs(words)) for doc_id, words in tokenized
    ]
    assert expected[60][:6] == (99, 2, 0, 8, 2, 4000)
    assert_same_rows(periodic_run_report(make_texts_df(spark, rows)), expected)


def test_passthrough_columns_empty_input_and_invalid_limits(spark):
    docs = with_conflicting_columns(
        make_texts_df(spark, [(1, None), (2, "")])
    ).selectExpr("*", "'mine' AS found", "'stale' AS runs")
    result_df = find_periodic_runs(docs)
    assert result_df.columns == [*docs.columns, "n_words", "collapsed"]
    assert {row[2:-3] for row in result_df.collect()} == {
        ("mine",) * (len(CONFLICTING_COLUMNS) + 1)
    }
    assert [row[-3:] for row in result_df.collect()] == [([], 0, "")] * 2
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert periodic_run_report(make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(docs, min_repeats=1)
