"""Tests of queries on a few synthetic reports and triples against hand-computed values."""

import math
from dataclasses import astuple, replace

import pytest

from signalmine.prior import DEFAULT_PRIOR, PARAMETERS, TEXTBOOK_PRIOR
from signalmine.queries import (
    counting,
    network,
    priors,
    quality,
    reports,
    scores,
    screens,
)
from tests import brute_force
from tests.made_up_tables import write_tables
from tests.support import assert_same_rows

# (isr, gender, date, drugs, reactions). In January, A, B and X co-occur in 3 of 20 female reports
# (27 / 400 expected). February adds 1 (8 / 9 expected), and the only male report 1 (1 expected).
REPORTS = [
    (1, "F", "20080101", "AB", "X"),
    (2, "F", "20080101", "AB", "X"),
    (3, "F", "20080101", "ABD", "X"),
    *((isr, "F", "20080101", "C", "Y") for isr in range(4, 21)),
    (21, "F", "20080201", "AB", "X"),
    (22, "F", "20080201", "A", "X"),
    (23, "F", "20080201", "B", "Y"),
    (24, "M", "20080301", "AB", "X"),
    (25, "UNK", "20080101", "C", "Y"),
    (26, "F", "20071231", "C", "Y"),
    (27, "F", "20080101", "", "Y"),
    (28, "F", "20080101", "C", ""),
]
JANUARY = 27 / 400
WOMEN = 27 / 400 + 8 / 9
EVERYONE = 27 / 400 + 8 / 9 + 1

# The counts are distinct, so each triple is squashed to its own point in the middle bin.
TRIPLES = [
    ("A", "B", "X", 30, 1.0),
    ("A", "B", "Y", 9, 0.5),
    ("A", "C", "X", 20, 1.0),
    ("B", "C", "X", 10, 1.0),
    ("C", "D", "X", 3, 3.0),
]
POINTS = [(n, e, 1) for *_, n, e in TRIPLES]
CANDIDATE_PRIORS = [(1, *astuple(TEXTBOOK_PRIOR)), (2, -1.0, 1.0, 1.0, 1.0, 0.5)]


def make_tables(rows) -> dict[str, list]:
    def make_demographics_row(isr, case_id, gender, fda_date, age=40):
        death_date = "20080505" if isr == 2 else None
        defaults = {"age_code": "YR", "file_quarter": "2008Q1", "death_dt": death_date}
        return {
            "isr": isr,
            "case_id": case_id,
            "gender": gender,
            "fda_dt": fda_date,
            "age": age,
        } | defaults

    follow_up = make_demographics_row(99, 1, "M", "20090101", age=41)
    return {
        "demographics": [
            follow_up,
            *(
                make_demographics_row(isr, isr, sex, date)
                for isr, sex, date, _, _ in rows
            ),
        ],
        "drugs": [{"isr": row[0], "name": name} for row in rows for name in row[3]],
        "reactions": [{"isr": row[0], "code": code} for row in rows for code in row[4]],
        "registry_triples": [
            *TRIPLES,
            ("A", "D", "X", 1, 5.0),
            ("B", "D", "X", 8, 0.0),
        ],
        "priors": CANDIDATE_PRIORS,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), make_tables(REPORTS))


def root(function, low: float, high: float) -> float:
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if function(middle) < 0 else (low, middle)
    return low


def eb05(n: int, e: float) -> float:
    return root(
        lambda x: brute_force.posterior_cdf(x, n, e, DEFAULT_PRIOR) - 0.05, 0, 100
    )


def test_case_history(spark, folder):
    first_case = reports.case_history(spark, folder).filter("case_id = 1")
    assert_same_rows(
        first_case, [(1, 1, ["F", "M"], [40, 41], ["20080101", "20090101"])]
    )


def test_cohort_attrition(spark, folder):
    exclusions = ("gender", "date", "follow_up", "no_drugs", "no_reactions")
    expected = [
        ("2008Q1", "kept", 24, 24),
        *(("2008Q1", outcome, 1, 1) for outcome in exclusions),
    ]
    assert_same_rows(quality.cohort_attrition(spark, folder), expected)


def test_drug_name_corrections(spark, folder):
    assert_same_rows(quality.drug_name_corrections(spark, folder), [("D", 1, "C", 20)])


def test_signal_emergence_reports_transient_signal(spark, folder):
    assert eb05(3, JANUARY) > 2 > max(eb05(4, WOMEN), eb05(5, EVERYONE))
    expected = [("A", "B", "X", "200801", 3, eb05(3, JANUARY), False)]
    assert_same_rows(screens.signal_emergence(spark, folder), expected)


def test_signals_by_gender_and_case_listing(spark, tmp_path):
    rows = (
        REPORTS[:20]
        + [(isr, "M", "20080301", "C", "Y") for isr in range(30, 39)]
        + REPORTS[23:]
    )
    data_dir = write_tables(tmp_path, make_tables(rows))
    expected = [("A", "B", "X", 3, eb05(3, JANUARY), 1, None)]
    assert_same_rows(screens.signals_by_gender(spark, data_dir), expected)
    bound = eb05(4, JANUARY + 1 / 100)
    expected = [
        ("A", "B", "X", isr, bound, int(isr == 3), isr == 2) for isr in (1, 2, 3, 24)
    ]
    assert_same_rows(screens.signal_case_listing(spark, data_dir), expected)


def test_interaction_excess_and_two_way_baseline(spark, folder):
    expected = [("A", "B", "X", 5, 5, 1.0, 1.0, 0.0, 1.0)]
    assert_same_rows(counting.interaction_excess(spark, folder), expected)
    # Add 0.5 per cell, then equate the products of cells with even and odd numbers of absent items.
    shift = root(
        lambda d: (5.5 + d) * (0.5 + d) ** 2 * (1.5 + d) - odds_ratio_cell_product(d),
        -0.5,
        0.5,
    )
    expected = [("A", "B", "X", 5, 5.5 + shift, 5.5 / (5.5 + shift))]
    assert_same_rows(counting.two_way_baseline(spark, folder), expected)


def odds_ratio_cell_product(shift: float) -> float:
    return (0.5 - shift) ** 2 * (1.5 - shift) * (17.5 - shift)


def test_prior_log_likelihoods(spark, folder):
    expected = [(1, True, brute_force.loglik(POINTS, TEXTBOOK_PRIOR)), (2, False, None)]
    assert_same_rows(priors.prior_log_likelihoods(spark, folder), expected)


def truncated_share(n: int, e: float) -> float:
    component_loglik = brute_force.log_truncated(n, e, 0.2, 0.1, 3)
    return (
        math.exp(component_loglik - brute_force.loglik([(n, e, 1)], TEXTBOOK_PRIOR, 3))
        / 3
    )


def test_component_responsibilities(spark, folder):
    expected = [
        (
            n,
            5,
            e,
            1,
            brute_force.posterior(n, e, TEXTBOOK_PRIOR)[0][0],
            truncated_share(n, e),
        )
        for n, e, _ in POINTS
    ]
    assert_same_rows(priors.component_responsibilities(spark, folder), expected)


def test_likelihood_scores(spark, folder):
    def partial_derivative(name):
        def loglik(value):
            return brute_force.loglik(POINTS, replace(TEXTBOOK_PRIOR, **{name: value}))

        return brute_force.numerical_derivative(loglik, getattr(TEXTBOOK_PRIOR, name))

    gradient = list(map(partial_derivative, PARAMETERS))
    responsibility = sum(truncated_share(n, e) for n, e, _ in POINTS) / len(POINTS)
    expected = [
        (1, 1, *gradient[:2], responsibility),
        (1, 2, *gradient[2:4], 1 - responsibility),
    ]
    assert_same_rows(priors.likelihood_scores(spark, folder), expected, rel=1e-6)


def test_posterior_curves(spark, folder):
    def density(x, n, e):
        components = brute_force.posterior(n, e, TEXTBOOK_PRIOR)
        return sum(
            w * b**a * x ** (a - 1) * math.exp(-b * x) / math.gamma(a)
            for w, a, b in components
        )

    def evaluate_curves(x, n, e):
        values = density(x, n, e), brute_force.posterior_cdf(x, n, e, TEXTBOOK_PRIOR)
        return (value if value >= 1e-9 else 0.0 for value in values)

    expected = [
        (*names, x, *evaluate_curves(x, n, e))
        for *names, n, e in TRIPLES
        for x in (1, 2, 5, 10)
    ]
    assert_same_rows(scores.posterior_curves(spark, folder), expected)


def test_false_discovery_ranking(spark, folder):
    ranked = sorted(
        (max(brute_force.posterior_cdf(2, n, e, TEXTBOOK_PRIOR), 1e-9), names)
        for *names, n, e in TRIPLES
    )
    expected = [
        (*names, p_null, sum(p for p, _ in ranked[:rank]) / rank)
        for rank, (p_null, names) in enumerate(ranked[:4], 1)
    ]
    assert_same_rows(scores.false_discovery_ranking(spark, folder), expected)


def test_threshold_sweep(spark, folder):
    # Bounds: 17.5, 6.4, 10.7, 4.4, 0.25; with the scale parameterization: 26.7, 3.5, 16.4, 6.7, 2.6.
    sweep_df = scores.threshold_sweep(spark, folder).filter(
        "min_support IN (1, 10) AND threshold > 1"
    )
    expected = [(1, 2, 6, 4, 3, 3, 3, 2), (1, 5, 6, 3, 2, 3, 1, 0)]
    assert_same_rows(
        sweep_df, [*expected, (10, 2, 3, 3, 3, 3, 1, 1), (10, 5, 3, 2, 2, 3, 1, 0)]
    )


def test_interaction_triangles(spark, folder):
    expected = [("A", "B", "C", eb05(10, 1), 1)]
    assert_same_rows(network.interaction_triangles(spark, folder), expected)
