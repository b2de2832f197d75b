"""Signal drill-downs by gender, by month and by individual report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    max_by,
    size,
    struct,
    substring,
    when,
)

from signalmine.operators.dealing import (
    TASK_COLUMN,
    task_window,
    plan_reaction_partitions,
    join_triples_to_reports,
)
from signalmine.operators.direct_counts import count_totals
from signalmine.operators.scoring import lower_bound_if_supported
from signalmine.schemas import TRIPLE_COLUMNS
from signalmine.settings import Scoring


def signals_by_gender(baskets: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Return triples that are a signal for women or men, with each gender's count and EB05."""
    totals = count_totals(
        baskets, min_support=scoring.min_support, by=[TASK_COLUMN, "gender"]
    )
    agg_exprs, output_cols = [], []
    for gender in ("f", "m"):
        for name in ("actual", "expected"):
            gender_count = when(col("gender") == gender.upper(), col(name)).otherwise(0)
            agg_exprs.append(F.sum(gender_count).alias(f"{name}_{gender}"))
        lower_bound = lower_bound_if_supported(
            f"actual_{gender}", f"expected_{gender}", scoring
        )
        output_cols += [f"actual_{gender}", lower_bound.alias(f"eb05_{gender}")]
    pivoted = (
        totals.groupBy(TASK_COLUMN, *TRIPLE_COLUMNS)
        .agg(*agg_exprs)
        .select(*TRIPLE_COLUMNS, *output_cols)
    )
    return pivoted.filter(greatest("eb05_f", "eb05_m") >= scoring.threshold)


def signal_emergence(baskets: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Return the month in which each triple first became a signal, and whether it still is one.

    Strata do not span months, so one aggregation and a running sum reproduce each month's screen.
    """
    with_month = baskets.withColumn("month", substring("time_bucket", 1, 6))
    monthly = count_totals(
        with_month, min_support=scoring.min_support, by=[TASK_COLUMN, "month"]
    )
    running_window = task_window(*TRIPLE_COLUMNS).orderBy("month")
    running_totals = monthly.withColumns(
        {name: F.sum(name).over(running_window) for name in ("actual", "expected")}
    ).filter(col("actual") >= scoring.min_support)
    scored = running_totals.withColumn(
        "eb05", lower_bound_if_supported("actual", "expected", scoring)
    )

    is_signal = col("eb05") >= scoring.threshold
    snapshot = struct(col("month").alias("first_month"), "actual", "eb05")
    return (
        scored.groupBy(*TRIPLE_COLUMNS, TASK_COLUMN)
        .agg(
            F.min(when(is_signal, snapshot)).alias("first"),
            max_by(is_signal, "month").alias("still_signal"),
        )
        .filter(col("first").isNotNull())
        .select(*TRIPLE_COLUMNS, "first.*", "still_signal")
    )


def signal_case_listing(
    signals: DataFrame, baskets: DataFrame, cohort_rows: DataFrame
) -> DataFrame:
    """List each materialized signal's reports as (d1, d2, reac, isr, eb05, other_drugs, died).

    ``cohort_rows`` are the demographics rows that passed the cohort filter.
    """
    reports = baskets.select("isr", "drug_names", "codes").distinct()
    deaths = cohort_rows.dropna(subset="death_dt").select("isr").distinct()
    reports = reports.join(
        deaths.withColumn("died", lit(True)), "isr", "left"
    ).withColumns(
        {
            "other_drugs": (size("drug_names") - 2).cast("long"),
            "died": col("died").isNotNull(),
        }
    )
    listing = join_triples_to_reports(
        reports,
        signals.select(*TRIPLE_COLUMNS, "eb05"),
        plan_reaction_partitions(baskets),
    )
    return listing.select(*TRIPLE_COLUMNS, "isr", "eb05", "other_drugs", "died")
