"""Tests for quantile cut points, binning and data squashing."""

import bisect
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit
from signalmine.operators.squash import squash
from signalmine.queries import squashing, squashing_sql
from signalmine.session import create_local_df
from tests.support import assert_matches_sql, assert_same_rows

CUT_POINTS = [0.0, 38.0, 78.0, 118.0, 158.0, 198.0]


@pytest.fixture(scope="module")
def evens(spark):
    return spark.range(0, 200, 2).select(
        lit(3).alias("actual"), col("id").cast("double").alias("expected")
    )


@pytest.fixture(scope="module")
def groups():
    """Return groups of sizes 2 to 256, plus a large group with a third of its values tied."""
    rng = random.Random(3)
    small_groups = {
        size + 2: [rng.random() for _ in range(size)] for size in range(2, 257)
    }
    return {
        3: [0.5] * 20_000 + [rng.expovariate(1) for _ in range(40_000)],
        **small_groups,
    }


@pytest.fixture(scope="module")
def totals(spark, groups):
    rows = [(actual, value) for actual, values in groups.items() for value in values]
    return create_local_df(spark, rows, "actual long, expected double").repartition(7)


def test_squash_matches_known_values(evens):
    squashed_df = squash(evens.withColumn("expected", col("expected") + 1), q=6)
    sums = [0, 380, 1180, 1980, 2780, 3580]
    weights = [1, 19, 20, 20, 20, 20]
    assert_same_rows(
        squashed_df,
        [
            (3, i, CUT_POINTS[i] + 1, float(sums[i] + weights[i]), weights[i])
            for i in range(6)
        ],
    )


def test_approx_bins_contain_exactly_the_values_between_edges(groups, totals):
    bins = defaultdict(list)
    for row in sorted(squash(totals, exact=False).collect()):
        bins[row.actual].append(row)
    for actual, values in groups.items():
        assert sum(row.weight for row in bins[actual]) == len(values)
        edges = [0, *(row.upper_edge for row in bins[actual]), math.inf]
        for lower, upper, next_upper, row in zip(
            edges, edges[1:], edges[2:], bins[actual]
        ):
            # When two bins share an upper edge, values on that edge belong to the later bin.
            bin_values = [
                x for x in values if lower < x < upper or x == upper != next_upper
            ]
            assert (row.weight, row.expected) == (
                len(bin_values),
                pytest.approx(sum(bin_values)),
            )


def test_approx_quantiles_are_exact_on_small_edge_case_groups(spark, odd_dir):
    quantiles_df = squashing.approx_expected_quantiles(spark, odd_dir)
    assert assert_matches_sql(quantiles_df, squashing_sql.EXPECTED_QUANTILES, odd_dir)
    squashed_df = squashing.approx_squash(spark, odd_dir).drop("upper_edge")
    assert assert_matches_sql(squashed_df, squashing_sql.SQUASHED, odd_dir)
