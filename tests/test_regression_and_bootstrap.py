"""Check regression and bootstrap, which have no closed form, against reference computations."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pytest import approx
from signalmine.model.regression import estimate_adjusted_effects
from signalmine.operators.scoring import min_support
from signalmine.queries import counting, inputs, screens
from signalmine.session import create_local_df

BASKETS_DDL = "isr long, drug_names array<string>, codes array<string>"


def basket_to_triples(basket):
    pairs = itertools.combinations(basket.drug_names, 2)
    return [(*pair, reac) for pair in pairs for reac in basket.codes]


def ridge_objective(x, y, weights):
    margins = x @ weights
    return (np.logaddexp(0, margins) - y * margins).sum() + weights[1:] @ weights[
        1:
    ] / 2


def fit_ridge(x, y):
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty @ weights)
    return weights


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_regression_minimizes_ridge_objective(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    baskets = inputs.unstratified_baskets(spark, data_dir).collect()
    drug_counts = Counter(name for basket in baskets for name in basket.drug_names)
    reac_counts = Counter(code for basket in baskets for code in basket.codes)
    drugs = [name for name, n in drug_counts.items() if n >= 10]
    targets = sorted(reac_counts, key=lambda code: (-reac_counts[code], code.encode()))[
        :5
    ]
    x = np.array(
        [[1, *(name in basket.drug_names for name in drugs)] for basket in baskets],
        float,
    )

    result = counting.adjusted_reaction_regression(spark, data_dir).collect()
    rows_by_key = {(row.reac, row.drug): row for row in result}
    assert len(result) == len(targets) * len(drugs)
    for reac in targets:
        y = np.array([reac in basket.codes for basket in baskets], float)
        rows = [rows_by_key[reac, name] for name in drugs]
        assert [row.n_drug for row in rows] == list(x.sum(axis=0)[1:])
        assert [row.n_both for row in rows] == list((y @ x)[1:])
        fitted_weights = np.array(
            [rows[0].intercept, *(row.coefficient for row in rows)]
        )
        min_objective = ridge_objective(x, y, fit_ridge(x, y))
        assert ridge_objective(x, y, fitted_weights) == approx(min_objective, rel=1e-4)


def test_regression_adjusts_for_confounding_by_comedication(spark):
    exposure_groups = [
        (["CAUSE", "BYSTANDER"], 160, 40),
        (["CAUSE"], 80, 20),
        (["BYSTANDER"], 10, 90),
    ]
    reports = [
        (names, ["ALWAYS"] + ["HARM"] * (i < n_cases))
        for names, n_cases, n_noncases in [*exposure_groups, ([], 30, 270)]
        for i in range(n_cases + n_noncases)
    ]
    baskets_df = create_local_df(
        spark, [(isr, *report) for isr, report in enumerate(reports)], BASKETS_DDL
    )
    effects = {
        (row.reac, row.drug): row
        for row in estimate_adjusted_effects(baskets_df).collect()
    }
    assert effects["HARM", "CAUSE"].coefficient > 3
    assert abs(effects["HARM", "BYSTANDER"].coefficient) < 0.2
    assert 10 < effects["ALWAYS", "CAUSE"].intercept < np.inf


def test_bootstrap_stability_on_edge_case_reports(spark, odd_dir):
    rows = screens.bootstrap_signal_stability(spark, odd_dir).collect()
    assert rows and len({row[:3] for row in rows}) == len(rows)
    assert all(
        row.eb05 >= 2 and row.stability == row.n_recurred / row.n_resamples
        for row in rows
    )


@pytest.mark.parametrize(
    "query", [counting.adjusted_reaction_regression, screens.bootstrap_signal_stability]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
