"""Scoring, posterior and signal decision queries for the registry triples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from signalmine.functions import posterior
from signalmine.functions.marginal import log_nb_pmf
from signalmine.functions.special import flush_to_zero
from signalmine.model import decisions
from signalmine.operators import scoring
from signalmine.operators.ordering import with_file_order_row_number
from signalmine.plans.stages import store_signals
from signalmine.prior import TEXTBOOK_PRIOR, Prior, components
from signalmine.queries import inputs
from signalmine.schemas import TRIPLE_COLUMNS
from signalmine.settings import SCALE_SCORING, Scoring

_COUNT_COLUMNS = ("actual", "expected")


def score_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw reporting ratio, EBGM and lower credible bound for each supported triple."""
    return scoring.score_triples(inputs.supported_totals(spark, data_dir))


def score_signals_rate_bound(
    spark: SparkSession, data_dir: str, settings: Scoring = Scoring()
) -> DataFrame:
    """Detect signals using the true lower credible bound, write them sorted and add their rank."""
    ranked_df = store_signals(
        inputs.registry_totals(spark, data_dir),
        inputs.create_run_folder(spark),
        settings,
    )
    return with_file_order_row_number(ranked_df, "signal_rank", start=1)


def score_signals_scale_bound(
    spark: SparkSession, data_dir: str, settings: Scoring = SCALE_SCORING
) -> DataFrame:
    """Detect signals, treating the posterior rate as a scale and dropping bounds above 10."""
    return store_signals(
        inputs.registry_totals(spark, data_dir),
        inputs.create_run_folder(spark),
        settings,
    )


def top_signals_per_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drug pair signals for each reaction."""
    signals_df = scoring.find_signals(inputs.registry_totals(spark, data_dir))
    return scoring.top_signals_per_reaction(signals_df).select(
        "reac", "signal_rank", "d1", "d2", "actual", "ebgm", "eb05", "n_signals"
    )


def mixture_scores(
    spark: SparkSession, data_dir: str, prior: Prior = TEXTBOOK_PRIOR
) -> DataFrame:
    """Compute each triple's per-component log-probabilities, posterior weight and EBGM."""
    component1, component2 = components(prior)
    return inputs.supported_totals(spark, data_dir).select(
        *TRIPLE_COLUMNS,
        log_nb_pmf(*_COUNT_COLUMNS, *component1).alias("log_f1"),
        log_nb_pmf(*_COUNT_COLUMNS, *component2).alias("log_f2"),
        posterior.posterior_weight(*_COUNT_COLUMNS, prior).alias("q"),
        posterior.ebgm(*_COUNT_COLUMNS, prior).alias("ebgm"),
    )


def posterior_curves(
    spark: SparkSession,
    data_dir: str,
    ratios: Sequence[float] = (1, 2, 5, 10),
    prior: Prior = TEXTBOOK_PRIOR,
) -> DataFrame:
    """Evaluate each triple's posterior density and CDF at the given reporting ratios."""
    curve_columns = {
        "density": posterior.posterior_density("ratio", *_COUNT_COLUMNS, prior),
        "cdf": posterior.posterior_cdf("ratio", *_COUNT_COLUMNS, prior),
    }
    return (
        inputs.supported_totals(spark, data_dir)
        .withColumn("ratio", explode(lit(list(ratios))))
        .withColumns(curve_columns)
        .select(*TRIPLE_COLUMNS, "ratio", *map(flush_to_zero, curve_columns))
    )


def credible_intervals(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (5, 50, 95),
    prior: Prior = TEXTBOOK_PRIOR,
) -> DataFrame:
    """Compute each triple's posterior percentiles, by default the median and a 90% interval."""
    bound_columns = (
        posterior.credible_bound(*_COUNT_COLUMNS, prior, percentile / 100).alias(
            f"eb{percentile:02}"
        )
        for percentile in percentiles
    )
    return inputs.supported_totals(spark, data_dir).select(
        *TRIPLE_COLUMNS, *bound_columns
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals by minimum support, threshold and bound parameterization (rate or scale)."""
    return decisions.threshold_sweep(inputs.registry_totals(spark, data_dir))


def prior_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each signal is to the choice of candidate prior."""
    priors_df = inputs.priors(spark, data_dir)
    return decisions.prior_sensitivity(
        inputs.supported_totals(spark, data_dir), priors_df
    )


def false_discovery_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest set of triples with a false discovery rate of at most 5%."""
    supported_df = inputs.supported_totals(spark, data_dir)
    return decisions.false_discovery_ranking(supported_df, TEXTBOOK_PRIOR)
