"""Select reports, join them to their drugs and reactions, and explode them into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmine.operators import cohort, reports
from signalmine.operators.subsets import drug_combinations
from signalmine.plans.stages import write_rows
from signalmine.queries import inputs
from signalmine.scratch import materialize
from signalmine.sources.tables import read_report_tables, read_table


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographics rows that pass the cohort filter."""
    return cohort.filter_cohort(read_table(spark, data_dir, "demographics"))


def first_report_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum report ID for each case in the cohort."""
    return cohort.first_report_per_case(filter_cohort(spark, data_dir))


def representative_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort rows for each case's first report, with their strata."""
    return cohort.select_reports(read_table(spark, data_dir, "demographics"))


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's first report ID and the genders, ages and dates from all its cohort rows."""
    return cohort.case_history(filter_cohort(spark, data_dir))


def cogroup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup selected demographics, drugs and reactions by report ID, including incomplete reports."""
    demographics, drugs, reactions = read_report_tables(spark, data_dir)
    return reports.cogroup_reports(
        cohort.select_reports(demographics), drugs, reactions
    )


def report_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete representative report with its stratum, drug set and reaction set."""
    return reports.report_baskets(*read_report_tables(spark, data_dir))


def drug_reaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each complete representative report into (drug, reaction) rows and write them as text."""
    return write_rows(
        read_report_tables(spark, data_dir), inputs.create_run_folder(spark)
    )


def drug_pair_reaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each complete representative report into one row per drug pair and reaction."""
    demographics, drugs, reactions = read_report_tables(spark, data_dir)
    selected_reports = materialize(cohort.select_reports(demographics), "selected")
    return reports.drug_pair_reaction_rows(selected_reports, drugs, reactions)


def three_drug_combinations(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Generate all combinations of ``size`` drugs within each report."""
    return drug_combinations(read_table(spark, data_dir, "drugs"), size)
