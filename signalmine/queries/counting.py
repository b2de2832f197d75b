"""Queries for stratified counts, totals, and other count-based baselines and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from signalmine.model.regression import estimate_adjusted_effects
from signalmine.operators import baselines, contingency, itemsets, profiles
from signalmine.operators.reports import union_by_name
from signalmine.plans import stages
from signalmine.queries import inputs
from signalmine.schemas import DRUG_REACTION_ROWS, STRATUM_COLUMNS, TRIPLE_COLUMNS
from signalmine.sources.tables import read_report_tables

# Labels for the count tables, in the same order as stages.COUNT_TABLES.
COUNT_KINDS = ("stratum", "drug", "reaction", "drug_reaction", "triple")


def stratified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the row and count tables, then union the five count tables, labelled by ``kind``."""
    tables = read_report_tables(spark, data_dir)
    count_tables = stages.write_rows_and_counts(tables, inputs.create_run_folder(spark))
    labelled = (
        counts.withColumn("kind", lit(kind)).withColumnRenamed("drug", "d1")
        for kind, counts in zip(COUNT_KINDS, count_tables)
    )
    return union_by_name(*labelled).select(
        "kind", *STRATUM_COLUMNS, *TRIPLE_COLUMNS, "n_reports"
    )


def actual_expected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each triple's actual and expected count from the stored count tables."""
    run = inputs.create_run_folder(spark)
    stages.write_counts(read_report_tables(spark, data_dir), run)
    return stages.totals_from_counts(spark, run.path, run.path)


def daily_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triple counts and marginals per stratum, using only the stored drug-reaction rows."""
    run = inputs.create_run_folder(spark)
    stages.write_rows(read_report_tables(spark, data_dir), run)
    return stages.cells_from_rows(spark, run.locate(DRUG_REACTION_ROWS), run.path)


def all_strata_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the screen's expected counts with all-strata and unstratified expected counts."""
    return baselines.all_strata_baseline(inputs.baskets(spark, data_dir))


def drug_reaction_disproportionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 table and classical ratios per drug and reaction, without shrinkage."""
    return contingency.disproportionality(inputs.unstratified_baskets(spark, data_dir))


def interaction_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a reaction's reporting rate for a drug pair with its rate for each drug alone."""
    return contingency.interaction_excess(inputs.unstratified_baskets(spark, data_dir))


def two_way_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each triple's count with the baseline implied by its three pairwise associations."""
    return contingency.two_way_baseline(inputs.unstratified_baskets(spark, data_dir))


def adjusted_reaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drug's effect on the five most common reactions, adjusted for co-medication."""
    return estimate_adjusted_effects(inputs.unstratified_baskets(spark, data_dir))


def frequent_drug_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug combinations of any size that are frequently taken together."""
    return itemsets.frequent_drug_sets(inputs.unstratified_baskets(spark, data_dir))


def approx_frequent_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triples with at least 1/5000 of all occurrences, without counting every triple."""
    _, drugs, reactions = read_report_tables(spark, data_dir)
    return itemsets.frequent_triples(drugs, reactions).withColumnRenamed(
        "n_reports", "estimate"
    )


def approx_drug_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and reports per drug and estimate its distinct co-reported drugs and reactions."""
    _, drugs, reactions = read_report_tables(spark, data_dir)
    return itemsets.estimate_drug_reach(drugs, reactions)


def similar_reaction_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each drug's ten most similar drugs by over-reported reactions, as in a drug class."""
    baskets = inputs.unstratified_baskets(spark, data_dir)
    return profiles.similar_profiles(profiles.reaction_profiles(baskets))
