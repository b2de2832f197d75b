"""Tests of the model formulas against known values and reference implementations."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pytest import approx

from signalmine.functions import kernels, marginal, posterior, special
from signalmine.prior import DEFAULT_PRIOR, TEXTBOOK_PRIOR, Prior
from signalmine.queries import inputs, scores
from signalmine.schemas import TRIPLE_COLUMNS
from signalmine.session import create_local_df
from tests import brute_force

NEARLY_FLAT_PRIOR = Prior(1e-5, 0.08233474, 3.32444654, 3.33311009, 1.0)


def evaluate_columns(spark, rows, *columns, ddl="n long, e double"):
    return create_local_df(spark, rows, ddl).select(*columns).collect()


@pytest.mark.parametrize(
    "prior, n, e, expected",
    [
        (
            NEARLY_FLAT_PRIOR,
            20,
            0.234,
            (1.203258e-09, 1, 61.650345, 41.900740, 88.132121, 4.192909),
        ),
        (
            DEFAULT_PRIOR,
            3,
            0.05,
            (1.207280e-09, 1, 8.784377, 2.854568, 21.978663, 0.234228),
        ),
        (
            DEFAULT_PRIOR,
            3,
            3.0,
            (1.808015e-07, 1, 0.777484, 0.252651, 1.945278, 2.646419),
        ),
        (
            DEFAULT_PRIOR,
            10,
            10.0,
            (5.391041e-08, 1, 0.928484, 0.530009, 1.534244, 55.536901),
        ),
        (
            TEXTBOOK_PRIOR,
            3,
            1.0,
            (4.092852e-02, 0.499808, 1.491692, 0.469530, 5.089204, 1.348770),
        ),
        (
            TEXTBOOK_PRIOR,
            5,
            5.0,
            (2.439704e-02, 0.162818, 0.752308, 0.370148, 1.434252, 18.814716),
        ),
    ],
)
def test_known_scores(spark, prior, n, e, expected):
    (row,) = evaluate_columns(
        spark,
        [(n, e)],
        marginal.nb_pmf("n", "e", prior.alpha1, prior.beta1),
        posterior.posterior_weight("n", "e", prior),
        posterior.ebgm("n", "e", prior),
        posterior.credible_bound("n", "e", prior),
        posterior.credible_bound("n", "e", prior, 0.95),
        posterior.credible_bound("n", "e", prior, posterior="scale"),
    )
    assert tuple(row) == approx(expected, rel=5e-6, abs=0)


def test_bound_above_cap_returns_not_found(spark):
    capped = posterior.credible_bound(
        "n", "e", DEFAULT_PRIOR, posterior="scale", cap=10.0
    )
    assert [
        row[0] for row in evaluate_columns(spark, [(10, 10.0), (3, 3.0)], capped)
    ] == approx([posterior.BOUND_NOT_FOUND, 2.646419])


@pytest.mark.parametrize("prior", [DEFAULT_PRIOR, TEXTBOOK_PRIOR])
def test_invalid_counts_return_null_scores(spark, prior):
    rows = evaluate_columns(
        spark,
        [(None, 1.0), (3, None), (3, 0.0), (3, -1.0)],
        posterior.reporting_ratio("n", "e"),
        posterior.ebgm("n", "e", prior),
        posterior.credible_bound("n", "e", prior),
        posterior.posterior_cdf(2.0, "n", "e", prior),
        posterior.posterior_density(2.0, "n", "e", prior),
        marginal.truncated_nb_pmf("n", "e", prior.alpha1, prior.beta1, 3),
    )
    assert {value for row in rows for value in row} == {None}


def test_all_weight_on_the_second_component(spark):
    columns = [
        score("n", "e", prior)
        for prior in (Prior(9.0, 9.0, 0.2, 0.1, 0.0), Prior(0.2, 0.1, 9.0, 9.0, 1.0))
        for score in (
            posterior.ebgm,
            posterior.credible_bound,
            posterior.posterior_weight,
        )
    ]
    (row,) = evaluate_columns(spark, [(4, 0.5)], *columns)
    assert row[:2] == row[3:5] and (row[2], row[5]) == (0, 1)


def test_special_functions(spark):
    xs = [1e-7, 0.2, 1.0, 7.5, 1e3, 1e12]
    columns = (
        special.log_gamma("x"),
        special.digamma("x"),
        special.log_gamma_ratio("x", 2.0, 1.0),
    )
    for x, row in zip(
        xs, evaluate_columns(spark, [(x,) for x in xs], *columns, ddl="x double")
    ):
        assert row[0] == approx(math.lgamma(x), rel=1e-13, abs=1e-13)
        assert row[1] == approx(
            brute_force.numerical_derivative(math.lgamma, x), rel=1e-9
        )
        assert row[2] == approx(math.log1p(x), rel=1e-13, abs=1e-13)


@pytest.mark.parametrize("level", [0.001, 0.05, 0.5, 0.95])
def test_gamma_quantiles_across_lookup_table_boundary(spark, level):
    counts = [0, 1, 3, 127, 128, 129, 5000]
    quantile = special.gamma_quantile("n", 0.3, level)
    for n, (x,) in zip(
        counts, evaluate_columns(spark, [(n, 1.0) for n in counts], quantile)
    ):
        assert brute_force.gamma_cdf(n + 0.3, x) == approx(level, rel=1e-7)


@settings(deadline=None, database=None)
@given(
    level=st.floats(0.001, 0.999),
    weight=st.floats(0, 1),
    shapes=st.tuples(st.floats(0.5, 3e4), st.floats(0.5, 3e4)),
    rates=st.tuples(st.floats(0.1, 100), st.floats(0.1, 100)),
)
def test_mixture_quantile_inverts_the_cdf(level, weight, shapes, rates):
    mixture = np.array([[weight], [shapes[0]], [rates[0]], [shapes[1]], [rates[1]]])
    (x,) = kernels.mixture_quantile(level, mixture)
    cdf1, cdf2 = (brute_force.gamma_cdf(a, b * x) for a, b in zip(shapes, rates))
    assert weight * cdf1 + (1 - weight) * cdf2 == approx(level, abs=1e-6)


def test_credible_intervals_match_nominal_levels(spark, odd_dir):
    totals = inputs.supported_totals(spark, odd_dir)
    rows = (
        scores.credible_intervals(spark, odd_dir)
        .join(totals, list(TRIPLE_COLUMNS))
        .collect()
    )
    assert len(rows) == totals.count()
    for row in rows:
        levels = [
            brute_force.posterior_cdf(bound, row.actual, row.expected, TEXTBOOK_PRIOR)
            for bound in (row.eb05, row.eb50, row.eb95)
        ]
        assert levels == approx([0.05, 0.5, 0.95], abs=1e-8)


@pytest.mark.parametrize(
    "values", [(0, 1, 1, 1, 0.5), (1, 1, 1, 1, 1.1), (1, math.nan, 1, 1, 0)]
)
def test_rejects_invalid_priors(values):
    with pytest.raises(ValueError):
        Prior(*values)


def test_rejects_invalid_bound_settings(spark):
    with pytest.raises(ValueError, match="level"):
        posterior.credible_bound(lit(3), lit(1), DEFAULT_PRIOR, level=5)
    with pytest.raises(ValueError, match="posterior"):
        posterior.credible_bound(lit(3), lit(1), DEFAULT_PRIOR, posterior="shape")
