"""Score totals under a prior, then filter and rank the signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number, when

from signalmine.functions.posterior import credible_bound, ebgm, reporting_ratio
from signalmine.operators.counts import get_item_columns
from signalmine.prior import DEFAULT_PRIOR, AnyPrior
from signalmine.settings import BoundParameterization, Scoring


def min_support(totals: DataFrame, min_reports: int = Scoring.min_support) -> DataFrame:
    """Keep scorable totals: at least ``min_reports`` reports and a positive expected count."""
    return totals.filter((col("actual") >= min_reports) & (col("expected") > 0))


def score_triples(
    totals: DataFrame,
    prior: AnyPrior = DEFAULT_PRIOR,
    posterior: BoundParameterization = "rate",
    cap: float | None = None,
    level: float = Scoring.level,
) -> DataFrame:
    """Add the reporting ratio ``rr``, shrinkage estimate ``ebgm`` and its lower bound ``eb05``."""
    return totals.withColumns(
        {
            "rr": reporting_ratio("actual", "expected"),
            "ebgm": ebgm("actual", "expected", prior),
            "eb05": credible_bound("actual", "expected", prior, level, posterior, cap),
        }
    )


def filter_signals(
    scored: DataFrame, threshold: float = Scoring.threshold
) -> DataFrame:
    """Keep the rows whose lower bound is at least ``threshold``."""
    return scored.filter(col("eb05") >= threshold)


def find_signals(totals: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Filter totals by minimum support, score them, and filter by the lower credible bound."""
    supported = min_support(totals, scoring.min_support)
    scored = score_triples(
        supported, scoring.prior, scoring.posterior, scoring.cap, scoring.level
    )
    return filter_signals(scored, scoring.threshold)


def lower_bound_if_supported(actual: str, expected: str, scoring: Scoring) -> Column:
    """Return the lower credible bound for the count columns, or null below the minimum support."""
    bound = credible_bound(
        actual, expected, scoring.prior, scoring.level, scoring.posterior, scoring.cap
    )
    return when(col(actual) >= scoring.min_support, bound)


def _rank_order(signals: DataFrame) -> list[Column | str]:
    return [desc("ebgm"), *get_item_columns(signals)]


def rank_signals(signals: DataFrame) -> DataFrame:
    """Sort by ``ebgm`` descending, breaking ties by name."""
    return signals.orderBy(*_rank_order(signals))


def top_signals_per_reaction(signals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` signals per reaction, with ``signal_rank`` and ``n_signals``.

    The count is computed outside the window so that Spark can limit each reaction to ``k`` rows
    per task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy("reac").orderBy(*_rank_order(signals)))
    top_signals = signals.withColumn("signal_rank", rank).filter(
        col("signal_rank") <= k
    )
    return top_signals.join(
        signals.groupBy("reac").agg(count("*").alias("n_signals")), "reac"
    )
