"""Data squashing: summarize many triples as a few weighted points for fitting the prior."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from signalmine.operators.quantiles import assign_bins, group_quantiles
from signalmine.operators.scoring import min_support
from signalmine.settings import Scoring

CUT_POINTS = 11


def squash(
    totals: DataFrame,
    q: int = CUT_POINTS,
    min_count: int = Scoring.min_support,
    exact: bool = True,
) -> DataFrame:
    """Bin triples with support >= ``min_count`` into (actual, bin, upper_edge, expected, weight).

    Within each actual count, the expected counts are binned at their ``q`` cut points; ``expected``
    is a bin's sum and ``weight`` its number of triples. ``totals`` must be materialized: it is
    read twice, and a recomputed sum may no longer equal the bin edge derived from it.
    """
    counts = min_support(totals, min_count).select("actual", "expected")
    edges = group_quantiles(counts, ["actual"], "expected", q, exact)
    return (
        assign_bins(counts, edges, ["actual"], "expected", edge="cut_point")
        .groupBy("actual", "bin", "upper_edge")
        .agg(F.sum("expected").alias("expected"), count("*").alias("weight"))
    )


def to_bin_points(squashed: DataFrame) -> DataFrame:
    """Convert each bin to a point (n, bin, e, w) at its mean expected count, weighted by size."""
    return squashed.select(
        col("actual").alias("n"),
        "bin",
        (col("expected") / col("weight")).alias("e"),
        col("weight").alias("w"),
    )


def select_fit_points(squashed: DataFrame) -> DataFrame:
    """Return points for fitting the prior, excluding bin 0 (each count's most extreme triple)."""
    return to_bin_points(squashed).filter(col("bin") >= 1)


def to_triple_points(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each triple to a point (extra_cols, n, e, w) of weight 1, for an unsquashed fit."""
    return totals.select(
        *extra_cols,
        col("actual").alias("n"),
        col("expected").alias("e"),
        lit(1).cast("long").alias("w"),
    )
