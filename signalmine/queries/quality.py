"""Data quality checks for the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmine.operators import audit, linkage
from signalmine.operators.reports import report_baskets
from signalmine.queries import inputs
from signalmine.sources.tables import read_report_tables, read_table


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count demographics rows per quarterly file and outcome (kept, or the exclusion reason)."""
    return audit.cohort_attrition(*read_report_tables(spark, data_dir))


def report_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity across the three tables: null IDs, duplicates and orphan rows."""
    return audit.report_link_audit(*read_report_tables(spark, data_dir))


def stratum_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sparsity by counting the strata of each size and the triples they produce."""
    return audit.stratum_size_profile(
        report_baskets(*read_report_tables(spark, data_dir))
    )


def duplicate_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find remaining duplicate cases: selected reports with the same stratum, drugs and reactions."""
    return linkage.duplicate_case_groups(inputs.baskets(spark, data_dir))


def link_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve case IDs to patients by linking on shared report IDs and sender case numbers."""
    return linkage.link_cases(read_table(spark, data_dir, "demographics"))


def drug_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare drug names that are one edit away from a common spelling."""
    return linkage.drug_name_corrections(read_table(spark, data_dir, "drugs"))
