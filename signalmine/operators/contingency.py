"""Unstratified contingency-table metrics that distinguish interactions from single-drug effects.

All public functions expect materialized, unstratified baskets, one per report.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, try_divide

from signalmine.operators.counts import (
    CELLS_PER_REPORT,
    drug_counts,
    drug_pair_counts,
    drug_reaction_counts,
    reaction_counts,
    triple_counts,
)
from signalmine.operators.skew import skew_lookup_join
from signalmine.schemas import TRIPLE_COLUMNS
from signalmine.scratch import materialize
from signalmine.session import run_concurrently
from signalmine.settings import Scoring

# Added to every cell of a table before fitting, to avoid zero counts.
CONTINUITY_CORRECTION = 0.5

_LOG_ODDS_RANGE = 128.0
_BISECTION_STEPS = 48


def disproportionality(
    baskets: DataFrame, min_count: int = Scoring.min_support
) -> DataFrame:
    """Compute the 2x2 table, proportional reporting ratio and odds ratio per drug and reaction."""
    pairs, drugs, reactions = _supported_counts(
        baskets, min_count, drug_reaction_counts, drug_counts, reaction_counts
    )
    table = _with_margins(
        pairs,
        {"n_drug": (drugs, ["drug"]), "n_reac": (reactions, ["reac"])},
        baskets.count(),
    )
    n11 = col("n_reports")
    n10 = col("n_drug") - n11
    n01 = col("n_reac") - n11
    n00 = col("n_all") - n11 - n10 - n01
    return table.select(
        "drug",
        "reac",
        n11.alias("n11"),
        n10.alias("n10"),
        n01.alias("n01"),
        n00.alias("n00"),
        try_divide(n11 / (n11 + n10), try_divide(n01, n01 + n00)).alias("prr"),
        try_divide(n11.cast("double") * n00, n10.cast("double") * n01).alias("ror"),
    )


def triple_margins(
    baskets: DataFrame, min_count: int = Scoring.min_support
) -> DataFrame:
    """Return ``n_triple`` and all marginal counts for each triple that reaches ``min_count``."""
    triples, drug_pairs, drug_reactions, drugs, reactions = _supported_counts(
        baskets,
        min_count,
        triple_counts,
        drug_pair_counts,
        drug_reaction_counts,
        drug_counts,
        reaction_counts,
    )
    margins = {
        "n_both": (drug_pairs, ["d1", "d2"]),
        "n_d1_reac": (drug_reactions, ["d1", "reac"]),
        "n_d2_reac": (drug_reactions, ["d2", "reac"]),
        "n_d1": (drugs, ["d1"]),
        "n_d2": (drugs, ["d2"]),
        "n_reac": (reactions, ["reac"]),
    }
    return _with_margins(
        triples.toDF(*TRIPLE_COLUMNS, "n_triple"), margins, baskets.count()
    )


def interaction_excess(
    baskets: DataFrame, min_count: int = Scoring.min_support
) -> DataFrame:
    """Compute a reaction's rate with both drugs and its ratio to the higher rate with only one."""
    n_triple = col("n_triple")
    n_both = col("n_both")
    single_drug_risks = {
        f"risk_{d}": try_divide(col(f"n_{d}_reac") - n_triple, col(f"n_{d}") - n_both)
        for d in ("d1", "d2")
    }
    risks = triple_margins(baskets, min_count).withColumns(
        {"risk_both": n_triple / n_both, **single_drug_risks}
    )
    excess_ratio = try_divide("risk_both", greatest(*single_drug_risks)).alias(
        "excess_ratio"
    )
    return risks.select(
        *TRIPLE_COLUMNS, n_triple, n_both, "risk_both", *single_drug_risks, excess_ratio
    )


def two_way_baseline(
    baskets: DataFrame, min_count: int = Scoring.min_support
) -> DataFrame:
    """Fit each triple's count from its three pairwise associations and compute the excess ratio.

    Every table with the same two-way margins is obtained by adding a constant to four of the eight
    cells and subtracting it from the other four. The model with no three-way interaction is the
    table in which both groups have the same product.
    """
    abc, ab, ac, bc = map(col, ("n_triple", "n_both", "n_d1_reac", "n_d2_reac"))
    a, b, c, total = map(col, ("n_d1", "n_d2", "n_reac", "n_all"))
    plus_cells = [abc, a - ab - ac + abc, b - ab - bc + abc, c - ac - bc + abc]
    minus_cells = [ab - abc, ac - abc, bc - abc, total - a - b - c + ab + ac + bc - abc]

    @arrow_udf("double")
    def fit_triple_count(*cells: pa.Array) -> pa.Array:
        plus, minus = np.split(np.array(cells, float) + CONTINUITY_CORRECTION, 2)
        # Bisect on the log-odds of how the sum of the two group minima is split between them. Each
        # cell is then a sum of non-negative terms, which is numerically stable even near zero.
        slack = plus.min(axis=0) + minus.min(axis=0)
        plus = plus - plus.min(axis=0)
        minus = minus - minus.min(axis=0)
        log_odds = np.zeros_like(slack)
        for step in _LOG_ODDS_RANGE / 2.0 ** np.arange(1, _BISECTION_STEPS + 1):
            plus_offset, minus_offset = slack / (1 + np.exp([-log_odds, log_odds]))
            log_odds += step * np.sign(
                (minus + minus_offset).prod(axis=0) - (plus + plus_offset).prod(axis=0)
            )
        return pa.array(plus[0] + slack / (1 + np.exp(-log_odds)))

    return (
        triple_margins(baskets, min_count)
        .select(
            *TRIPLE_COLUMNS,
            abc,
            fit_triple_count(*plus_cells, *minus_cells).alias("fitted"),
        )
        .withColumn("excess_ratio", (abc + CONTINUITY_CORRECTION) / col("fitted"))
    )


def _supported_counts(
    baskets: DataFrame, min_count: int, *count_funcs: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Materialize counts of at least ``min_count``. All subsets of a frequent itemset qualify."""
    tables = (
        count_func(baskets).filter(col("n_reports") >= min_count)
        for count_func in count_funcs
    )
    return run_concurrently(
        baskets.sparkSession,
        *(partial(materialize, table, "counts") for table in tables),
    )


def _with_margins(
    df: DataFrame, margins: dict[str, tuple[DataFrame, list[str]]], n_all: int
) -> DataFrame:
    for name, (counts, join_keys) in margins.items():
        df = skew_lookup_join(
            df,
            counts.toDF(*join_keys, name),
            join_keys,
            load=col(name) * CELLS_PER_REPORT,
        )
    return df.withColumn("n_all", lit(n_all).cast("long"))
