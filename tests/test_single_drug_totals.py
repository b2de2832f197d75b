"""Single-drug totals stay exact, with little replication, when a reaction is split across tasks."""

from collections import Counter

import pytest

from signalmine.operators import dealing
from signalmine.operators.direct_counts import count_totals
from signalmine.session import create_local_df
from tests.support import assert_same_rows, measure_shuffle_write

N_REPORTS, N_DRUGS = 1200, 12


def brute_force_totals(rows, min_support):
    marginals = Counter(
        (day, item) for _, day, drugs, codes in rows for item in ["", *drugs, *codes]
    )
    cell_counts = Counter(
        (day, d, r) for _, day, drugs, codes in rows for d in drugs for r in codes
    )
    actual, expected = Counter(), Counter()
    for (day, drug, reac), count in cell_counts.items():
        actual[drug, reac] += count
        expected[drug, reac] += (
            marginals[day, drug] * marginals[day, reac] / marginals[day, ""]
        )
    return [
        (*pair, actual[pair], expected[pair])
        for pair in actual
        if actual[pair] >= min_support
    ]


@pytest.mark.parametrize("min_support", [1, 3])
def test_skewed_reaction_is_partitioned_by_stratum(
    spark, tmp_path, monkeypatch, min_support
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 800)
    rows = []
    for isr in range(N_REPORTS):
        # One stratum is too large for a task. Two rare drugs only gain support across strata.
        day = None if isr >= N_REPORTS - 110 else isr % 100
        drugs = [f"D{i:02}-{isr % 2}" for i in range(N_DRUGS)]
        drugs += ["THRICE"] * (isr < 3) + ["TWICE"] * (isr < 2)
        rows.append((isr, day, drugs, ["X", "Y"] if isr < 5 else ["X"]))
    ddl = "isr long, day long, drug_names array<string>, codes array<string>"

    def check_totals():
        totals_df = count_totals(create_local_df(spark, rows, ddl), 1, min_support)
        assert_same_rows(totals_df, brute_force_totals(rows, min_support))

    assert measure_shuffle_write(spark, tmp_path / "log", check_totals) < 5 * N_REPORTS
