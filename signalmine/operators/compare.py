"""Compare the cell counts or signal lists of two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from signalmine.schemas import CELLS, TRIPLE_COLUMNS


def canonicalize_pairs(cells: DataFrame) -> DataFrame:
    """Sort each drug pair in ascending order, swapping the two drug counts to match."""
    column_swaps = {
        "d1": "d2",
        "d2": "d1",
        "d1_count": "d2_count",
        "d2_count": "d1_count",
    }
    is_reversed = col("d1") > col("d2")
    return cells.withColumns(
        {
            name: when(is_reversed, col(other)).otherwise(col(name))
            for name, other in column_swaps.items()
        }
    )


def diff_counts(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the cells whose row counts differ between two runs, with ``n_new`` and ``n_old``."""
    tagged = [
        canonicalize_pairs(cells).select(*CELLS.columns, lit(is_new).alias("is_new"))
        for cells, is_new in ((new, True), (old, False))
    ]
    return (
        tagged[0]
        .union(tagged[1])
        .groupBy(*CELLS.columns)
        .agg(count_if("is_new").alias("n_new"), count_if(~col("is_new")).alias("n_old"))
        .filter(col("n_new") != col("n_old"))
    )


def diff_signals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each triple in either list ``new``, ``dropped`` or ``kept``, with values from both."""

    def select_metrics(signals: DataFrame, suffix: str) -> DataFrame:
        renamed = (col(name).alias(f"{name}_{suffix}") for name in ("actual", "eb05"))
        return signals.select(*TRIPLE_COLUMNS, *renamed)

    status = (
        when(col("actual_before").isNull(), "new")
        .when(col("actual_after").isNull(), "dropped")
        .otherwise("kept")
    )
    joined = select_metrics(before, "before").join(
        select_metrics(after, "after"), list(TRIPLE_COLUMNS), "full"
    )
    return joined.select(
        *TRIPLE_COLUMNS, status.alias("status"), *joined.columns[len(TRIPLE_COLUMNS) :]
    )
