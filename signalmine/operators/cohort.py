"""Cohort selection: filter, deduplicate and stratify the demographics rows for a screen."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from signalmine.functions.arrays import expand_value_counts
from signalmine.operators.skew import skew_lookup_join
from signalmine.settings import EXACT_STRATA, Cohort, ReportSelection, Strata

# Aggregate functions that select a case's representative report id.
REPRESENTATIVE_AGGREGATES = {"first": F.min, "latest": F.max}


def cohort_predicates(min_year: int, max_age: int) -> dict[str, Column]:
    """Return the inclusion predicates by name. Text, including dates, is compared as raw strings."""
    return {
        "age_unit": col("age_code") == "YR",
        "gender": col("gender").isin("M", "F"),
        "date": col("fda_dt") >= str(min_year),
        "age": col("age").between(1, max_age),
    }


def filter_cohort(
    demographics: DataFrame,
    min_year: int = Cohort.min_year,
    max_age: int = Cohort.max_age,
) -> DataFrame:
    """Keep rows with a known gender and a plausible age in years, received from ``min_year`` on."""
    return demographics.filter(
        reduce(and_, cohort_predicates(min_year, max_age).values())
    )


def first_report_per_case(
    demographics: DataFrame, representative: ReportSelection = "first"
) -> DataFrame:
    """Return (case_id, isr) for each case's first or latest report. Null case ids form one case."""
    return demographics.groupBy("case_id").agg(
        REPRESENTATIVE_AGGREGATES[representative]("isr").alias("isr")
    )


def dedupe_cases(
    demographics: DataFrame, representative: ReportSelection = "first"
) -> DataFrame:
    """Keep the rows of each case's representative report to avoid double-counting patients."""
    report_ids = (
        first_report_per_case(demographics, representative).select("isr").distinct()
    )
    return skew_lookup_join(demographics, report_ids, ["isr"], "left_semi").select(
        *demographics.columns
    )


def assign_strata(demographics: DataFrame, strata: Strata = EXACT_STRATA) -> DataFrame:
    """Return ``isr``, ``case_id`` and the derived stratum columns for each row."""
    stratum_columns = (
        expr(expression).alias(name) for name, expression in strata.items()
    )
    return demographics.select("isr", "case_id", *stratum_columns)


def select_reports(demographics: DataFrame, cohort: Cohort = Cohort()) -> DataFrame:
    """Apply the cohort filters, deduplicate the remaining reports by case, then assign strata."""
    eligible = filter_cohort(demographics, cohort.min_year, cohort.max_age)
    return assign_strata(dedupe_cases(eligible, cohort.representative), cohort.strata)


def case_history(demographics: DataFrame) -> DataFrame:
    """Return each case's minimum isr and aligned arrays of its rows' genders, ages and dates.

    Duplicate rows are pre-aggregated into counts before grouping by case, and expanded again only
    in the result. An output row grows with the size of its case, so no screen uses this table.
    """
    entry = struct("isr", "fda_dt", "age", "gender").alias("entry")
    entry_counts = demographics.groupBy("case_id", entry).count()
    cases = entry_counts.groupBy("case_id").agg(
        F.min("entry.isr").alias("isr"),
        expand_value_counts(collect_list(struct("entry", "count"))).alias("entries"),
    )
    return cases.select(
        "case_id",
        "isr",
        col("entries.gender").alias("genders"),
        col("entries.age").alias("ages"),
        col("entries.fda_dt").alias("dates"),
    )
