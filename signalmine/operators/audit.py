"""Data-quality audits for validating the inputs of a screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from signalmine.functions.arrays import choose
from signalmine.operators.cohort import (
    cohort_predicates,
    filter_cohort,
    first_report_per_case,
)
from signalmine.operators.reports import union_by_name, get_stratum_columns
from signalmine.settings import Cohort


def cohort_attrition(
    demographics: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    cohort: Cohort = Cohort(),
) -> DataFrame:
    """Return (file_quarter, outcome, n_rows, n_reports) by first exclusion reason, or ``kept``."""
    checks = cohort_predicates(cohort.min_year, cohort.max_age) | {
        "no_isr": col("isr").isNotNull()
    }
    first_failure = coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    counts = demographics.groupBy(
        "isr", "file_quarter", first_failure.alias("outcome")
    ).count()

    eligible = filter_cohort(demographics, cohort.min_year, cohort.max_age)
    required_tables = {
        "follow_up": first_report_per_case(eligible, cohort.representative),
        "no_drugs": drugs,
        "no_reactions": reactions,
    }
    for outcome, table in required_tables.items():
        report_ids = table.select("isr").distinct().withColumn("found", lit(True))
        reason = coalesce("outcome", when(col("found").isNull(), outcome))
        counts = (
            counts.join(report_ids, "isr", "left")
            .withColumn("outcome", reason)
            .drop("found")
        )
    return counts.groupBy(
        "file_quarter", coalesce("outcome", lit("kept")).alias("outcome")
    ).agg(F.sum("count").alias("n_rows"), count("isr").alias("n_reports"))


def report_link_audit(
    demographics: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Count null-id, duplicate, orphaned and late-arriving rows per table and quarter.

    ``n_split`` counts the rows of reports that first appeared in an earlier quarter.
    """
    tables = {"demographics": demographics, "drugs": drugs, "reactions": reactions}
    distinct_rows = union_by_name(
        *(
            table.groupBy(*table.columns)
            .count()
            .select(lit(name).alias("table_name"), "isr", "file_quarter", "count")
            for name, table in tables.items()
        )
    )
    counts_by_report = distinct_rows.groupBy("isr", "table_name", "file_quarter").agg(
        F.sum("count").alias("rows"), count("*").alias("distinct_rows")
    )
    # A report's window has at most one row per table and quarter.
    report_window = Window.partitionBy("isr")
    has_isr = col("isr").isNotNull()
    issue_flags = {
        f"n_no_{name}": has_isr & ~F.max(col("table_name") == name).over(report_window)
        for name in tables
    }
    issue_flags["n_split"] = has_isr & (
        col("file_quarter") > F.min("file_quarter").over(report_window)
    )
    n_rows = col("rows")
    return (
        counts_by_report.withColumns(issue_flags)
        .groupBy("table_name", "file_quarter")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(has_isr, 0).otherwise(n_rows)).alias("n_null_isr"),
            F.sum(n_rows - col("distinct_rows")).alias("n_repeats"),
            *(
                F.sum(when(col(name), n_rows).otherwise(0)).alias(name)
                for name in issue_flags
            ),
        )
    )


def stratum_size_profile(baskets: DataFrame) -> DataFrame:
    """Profile stratum sparsity and cost as (stratum_size, n_strata, n_triples, max_triples).

    In a single-report stratum, expected equals actual, so it can never show a signal.
    """
    n_triples = choose(size("drug_names"), 2) * size("codes")
    strata = baskets.groupBy(*get_stratum_columns(baskets)).agg(
        count("*").alias("stratum_size"),
        F.sum(n_triples).alias("n_triples"),
        F.max(n_triples).alias("max_triples"),
    )
    return strata.groupBy("stratum_size").agg(
        count("*").alias("n_strata"),
        F.sum("n_triples").alias("n_triples"),
        F.max("max_triples").alias("max_triples"),
    )
