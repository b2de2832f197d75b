"""Tests that fits report the correct likelihood and no nearby or known prior scores higher."""

import itertools
import zlib
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from pytest import approx
from signalmine.operators.squash import squash
from signalmine.prior import PARAMETERS, Prior
from signalmine.queries import inputs, priors, priors_sql, screens, squashing_sql
from tests import brute_force
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, run_sql

TRUE_PRIOR = Prior(1.5, 0.3, 20.0, 20.0, 0.25)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def row_to_prior(row) -> Prior:
    return Prior(*(row[name] for name in PARAMETERS))


def load_squashed_points(data_dir):
    return [(n, e, w) for n, _, e, w in run_sql(squashing_sql.FIT_POINTS, data_dir)[1]]


def totals_to_points(totals):
    return [(row.actual, row.expected, 1) for row in totals]


def assert_is_local_maximum(points, prior, loglik, n_min=None):
    assert loglik == approx(brute_force.loglik(points, prior, n_min), rel=1e-8)
    for i, factor in itertools.product(range(5), (0.9, 1.1)):
        perturbed = list(astuple(prior))
        perturbed[i] = min(perturbed[i] * factor, 1 if i == 4 else np.inf)
        assert brute_force.loglik(points, Prior(*perturbed), n_min) < loglik + 0.05


def test_fit_without_squashing(spark, data_dir):
    (row,) = priors.fit_prior_unsquashed(spark, data_dir).collect()
    points = totals_to_points(inputs.supported_totals(spark, data_dir).collect())
    assert row.n_rows == len(points)
    assert_is_local_maximum(points, row_to_prior(row), row.loglik)


@pytest.mark.parametrize("n_min", [4, 40])
def test_likelihoods_are_truncated_at_minimum_count(spark, tmp_path, n_min):
    tables = make_edge_case_tables()
    triples = [
        (*row[:3], (row[3] or 0) + n_min, row[4])
        for row in tables["registry_triples"][:60]
    ]
    input_dir = write_tables(
        tmp_path, {"registry_triples": triples, "priors": tables["priors"][:1]}
    )
    for query, sql in (
        (priors.prior_log_likelihoods, priors_sql.PRIOR_LOG_LIKELIHOODS),
        (priors.likelihood_scores, priors_sql.LIKELIHOOD_SCORES),
    ):
        assert assert_matches_sql(query(spark, input_dir), sql, input_dir)


def test_cross_validation(spark, data_dir):
    folds = defaultdict(list)
    for row in inputs.supported_totals(spark, data_dir).collect():
        folds[zlib.crc32(f"{row.d1}${row.d2}".encode()) % 5].append(row)
    rows = priors.cross_validate_prior(spark, data_dir).collect()
    assert [row.fold for row in rows] == sorted(folds)
    for row in rows:
        test = totals_to_points(folds[row.fold])
        train = [
            point
            for k in folds
            if k != row.fold
            for point in totals_to_points(folds[k])
        ]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert_is_local_maximum(train, row_to_prior(row), row.train_loglik, n_min=3)
        assert row.test_loglik == approx(
            brute_force.loglik(test, row_to_prior(row), 3), rel=1e-8
        )


def test_fit_per_reaction_is_no_worse_than_grid_search(salting_spark, data_dir):
    groups = defaultdict(list)
    for row in inputs.supported_totals(salting_spark, data_dir).collect():
        groups[row.reac].append(row)
    rows = priors.fit_prior_per_reaction(salting_spark, data_dir).collect()
    assert rows and {row.reac: row.n_rows for row in rows} == {
        reac: len(group) for reac, group in groups.items() if len(group) >= 10
    }
    for row in rows:
        candidates = [
            (row.alpha, row.beta),
            *itertools.product(np.logspace(-6, 3, 19), repeat=2),
        ]
        fitted_loglik, *grid_logliks = (
            brute_force.loglik(
                totals_to_points(groups[row.reac]), Prior(*pair, 1, 1, 1), 3
            )
            for pair in candidates
        )
        assert (
            row.loglik == approx(fitted_loglik, rel=1e-8)
            and fitted_loglik > max(grid_logliks) - 0.01
        )


@pytest.mark.parametrize(
    "query",
    [
        priors.fit_prior,
        priors.fit_em_from_starts,
        priors.fit_prior_unsquashed,
        priors.fit_prior_per_reaction,
        priors.cross_validate_prior,
        screens.detect_signals_fitted_prior,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
