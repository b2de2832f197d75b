"""Quantile, binning and data squashing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmine.operators import squash
from signalmine.operators.quantiles import assign_bins, group_quantiles
from signalmine.plans.stages import store_squashed
from signalmine.queries import inputs
from signalmine.settings import Scoring
from signalmine.sources.tables import read_table


def expected_quantiles(
    spark: SparkSession, data_dir: str, n_quantiles: int = 11
) -> DataFrame:
    """Compute exact quantiles of the expected counts, grouped by actual count."""
    return group_quantiles(
        inputs.supported_totals(spark, data_dir), ["actual"], "expected", n_quantiles
    )


def approx_expected_quantiles(
    spark: SparkSession, data_dir: str, n_quantiles: int = 11
) -> DataFrame:
    """Approximate :func:`expected_quantiles` using sketches, in one pass with bounded memory."""
    totals_df = inputs.supported_totals(spark, data_dir)
    return group_quantiles(totals_df, ["actual"], "expected", n_quantiles, exact=False)


def assign_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each age to a bin using the analyst-defined edges for its age unit."""
    ages_df = read_table(spark, data_dir, "demographics").select(
        "isr", "age_code", "age"
    )
    edges_df = read_table(spark, data_dir, "age_edges")
    return assign_bins(ages_df, edges_df, ["age_code"], "age").drop("upper_edge")


def squash_distribution(
    spark: SparkSession, data_dir: str, min_support: int = Scoring.min_support
) -> DataFrame:
    """Aggregate supported triples into weighted bins and write them as comma-delimited text."""
    totals_df = inputs.registry_totals(spark, data_dir)
    return store_squashed(totals_df, inputs.create_run_folder(spark), min_support)


def approx_squash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squash triples using approximate quantiles to avoid sorting the large low-count groups."""
    return squash.squash(inputs.registry_totals(spark, data_dir), exact=False)


def fit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points used to fit the prior."""
    return squash.select_fit_points(squash_distribution(spark, data_dir))
