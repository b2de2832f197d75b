"""Streaming aggregates and table specs for :func:`signalmine.streaming.sinks.start_upsert_stream`.

All are independent of arrival order and pre-aggregate their rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    lit,
    quarter,
    struct,
    substring,
)

from signalmine.functions.arrays import collect_sorted_set
from signalmine.functions.text import calendar_day
from signalmine.operators.cohort import filter_cohort
from signalmine.operators.compare import canonicalize_pairs
from signalmine.operators.counts import with_expected_count
from signalmine.operators.reports import union_by_name
from signalmine.schemas import (
    STRATUM_COLUMNS,
    STRATUM_DDL,
    TRIPLE_COLUMNS,
    TRIPLE_DDL,
    TableSpec,
)
from signalmine.sources.cell_files import parse_nonempty_cells

FIRST_REPORTS = TableSpec(
    "first_reports", f"case_id bigint, isr bigint, {STRATUM_DDL}", keys=("case_id",)
)
DAILY_INTAKE = TableSpec(
    "daily_intake",
    "received_on date, n_reports bigint, n_late bigint",
    keys=("received_on",),
)
ASSEMBLED_REPORTS = TableSpec(
    "assembled_reports",
    "isr bigint, drug_names array<string>, codes array<string>, completed_in string",
    keys=("isr",),
)
CELL_TOTALS = TableSpec(
    "cell_totals",
    f"run_name string, {TRIPLE_DDL}, n_cells bigint, actual bigint, expected double",
    keys=("run_name", *TRIPLE_COLUMNS),
)


def first_reports(demographics: DataFrame) -> DataFrame:
    """Return the minimum cohort row per case, by ``isr`` then stratum, however late it arrives."""
    row = struct(
        "isr",
        col("fda_dt").alias("time_bucket"),
        col("age").alias("age_bucket"),
        "gender",
    )
    return (
        filter_cohort(demographics)
        .filter(col("isr").isNotNull())
        .groupBy("case_id")
        .agg(F.min(row).alias("first"))
        .select("case_id", *(f"first.{name}" for name in ("isr", *STRATUM_COLUMNS)))
    )


def daily_intake(demographics: DataFrame) -> DataFrame:
    """Count distinct reports per receipt date, and how many were filed in a later quarter."""
    day = calendar_day(col("fda_dt"))
    received_quarter = concat(substring("fda_dt", 1, 4), lit("Q"), quarter(day))
    # Every row emits late=False and late rows also emit late=True; each counts once per report.
    flags = array_distinct(array(lit(False), col("file_quarter") > received_quarter))
    flagged = demographics.select(
        day.alias("received_on"), "isr", explode(flags).alias("late")
    )
    return (
        _deduplicate_stream(flagged.dropna())
        .groupBy("received_on")
        .agg(
            count_if(~col("late")).alias("n_reports"), count_if("late").alias("n_late")
        )
    )


def assembled_reports(
    demographics: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return reports present in all three streams, with the quarter each became complete.

    Aggregating the union keeps one state row per report; stream-stream joins would keep every row.
    """
    rows = union_by_name(
        filter_cohort(demographics).select(
            "isr", col("file_quarter").alias("in_demographics")
        ),
        drugs.select("isr", "name", col("file_quarter").alias("in_drugs")),
        reactions.select("isr", "code", col("file_quarter").alias("in_reactions")),
    )
    first_seen = array(*map(F.min, ("in_demographics", "in_drugs", "in_reactions")))
    return (
        rows.filter(col("isr").isNotNull())
        .groupBy("isr")
        .agg(
            collect_sorted_set("name").alias("drug_names"),
            collect_sorted_set("code").alias("codes"),
            first_seen.alias("first_seen"),
        )
        .filter(forall("first_seen", isnotnull))
        .select(
            "isr", "drug_names", "codes", array_max("first_seen").alias("completed_in")
        )
    )


def cell_totals(lines: DataFrame) -> DataFrame:
    """Aggregate (run_name, line_text) cell lines by run and triple, ignoring duplicate cells."""
    cells = _deduplicate_stream(
        canonicalize_pairs(parse_nonempty_cells(lines, "run_name"))
    )
    return (
        with_expected_count(cells)
        .groupBy(*CELL_TOTALS.keys)
        .agg(
            count("*").alias("n_cells"),
            F.sum("dr_count").alias("actual"),
            F.sum("expected").alias("expected"),
        )
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark shuffles every duplicate to the task that holds the row's state. Deduplicating each Arrow
    batch first prevents heavily duplicated rows from skewing that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
