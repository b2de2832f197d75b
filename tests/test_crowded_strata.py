"""Tests that a skewed stratum split across tasks gets exact marginals with a small shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from signalmine.operators import dealing
from signalmine.operators.direct_counts import baskets_with_marginals
from signalmine.session import create_local_df
from tests.support import measure_shuffle_write

# Use more splits than there are bits in one bitmap word.
N_REPORTS, N_SHARES, N_COMMON_ITEMS = 2100, 70, 15


@pytest.mark.parametrize("weighted", [False, True])
def test_skewed_stratum_items_are_aggregated_once(
    spark, tmp_path, monkeypatch, weighted
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 4 * N_REPORTS // N_SHARES)
    rows = [
        (isr, [f"A{isr % 3}", f"B{isr % 4}"], [f"X{isr % 7}"])
        for isr in range(N_REPORTS)
    ]
    rows[:2] = [(0, ["ONCE", "TWICE"], ["A0"]), (1, ["TWICE"], [])]
    baskets = create_local_df(
        spark, rows, "isr long, drug_names array<string>, codes array<string>"
    )
    weight_kwargs = {"weights": lit([1, 3]), "n_weights": 2} if weighted else {}
    results = []

    def collect_marginals():
        results.extend(baskets_with_marginals(baskets, **weight_kwargs).collect())

    def expected_count(n_reports):
        return [n_reports, 3 * n_reports] if weighted else n_reports

    n_shuffled = measure_shuffle_write(spark, tmp_path / "log", collect_marginals)
    drug_counts, reaction_counts = (
        Counter(item for row in rows for item in row[i]) for i in (1, 2)
    )
    for basket, (isr, names, reactions) in zip(sorted(results), rows, strict=True):
        assert (basket.isr, basket.total_count) == (isr, expected_count(N_REPORTS))
        assert basket.drugs == [
            (name, expected_count(drug_counts[name])) for name in names
        ]
        assert basket.reactions == [
            (code, expected_count(reaction_counts[code])) for code in reactions
        ]
    assert n_shuffled < N_REPORTS + 1.5 * N_SHARES * N_COMMON_ITEMS
