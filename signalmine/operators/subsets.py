"""Explode a report's drug list into its subsets of a given size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, least, lit, sequence

from signalmine.functions.arrays import choose, explode_range, collect_sorted_set
from signalmine.operators.skew import repartition_across_tasks

# A row that would explode into more rows than this is split across tasks.
ROWS_PER_SHARE = 50_000


def drug_columns(k: int) -> list[str]:
    """Return the column names ``d1``, ..., ``dk``."""
    return [f"d{position}" for position in range(1, k + 1)]


def num_subset_salts(size: Column, k: int, rows_per_subset: Column | int = 1) -> Column:
    """Return the number of salts for splitting the subsets of ``size`` items by first item."""
    n_salts = ceil(choose(size, k) / ROWS_PER_SHARE * rows_per_subset)
    return least(n_salts, size - (k - 1)).cast("int")


def explode_positions(
    df: DataFrame, size: Column, k: int
) -> tuple[DataFrame, list[Column]]:
    """Explode into one row per ascending combination of ``k`` positions below ``size``.

    Returns the rows and their position columns. Each input row yields the combinations whose first
    position modulo ``_shares`` equals its ``_share``. The generators are chained, so the subsets
    are streamed and never held in memory as a single value.
    """
    positions: list[Column] = []
    for level in range(k):
        start, stride = (positions[-1] + 1, lit(1)) if level else ("_share", "_shares")
        position_range = sequence(start, size - (k - level), stride)
        df = df.withColumn(f"_position{level}", explode(position_range))
        positions.append(col(f"_position{level}"))
    return df, positions


def explode_subsets(
    df: DataFrame,
    items_col: str,
    k: int,
    number: str | None = None,
    names: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Explode the sorted, distinct array ``items_col`` into one row per subset of size ``k``.

    Adds the columns ``d1`` < ... < ``dk``, or ``names`` if given. ``number`` names an optional
    column for the subset's zero-based lexicographic index. Long arrays are split across tasks
    before being exploded; set ``in_place`` to skip that shuffle if all are known to be short.
    """
    if k < 1:
        raise ValueError(f"subsets need at least one element, not {k}")
    size = F.size(items_col)
    salted = (
        df.filter(size >= k)
        .withColumn("_shares", num_subset_salts(size, k))
        .withColumn("_share", explode_range(col("_shares")))
    )
    subsets, positions = explode_positions(
        salted if in_place else repartition_across_tasks(salted), size, k
    )
    subset_cols = [
        col(items_col)[pos].alias(name)
        for pos, name in zip(positions, names or drug_columns(k))
    ]
    if number:
        n_following = sum(
            choose(size - 1 - pos, k - level) for level, pos in enumerate(positions)
        )
        subset_cols.insert(0, (choose(size, k) - 1 - n_following).alias(number))
    return subsets.select(*df.columns, *subset_cols)


def drug_combinations(drugs: DataFrame, k: int) -> DataFrame:
    """Return all ``k``-subsets of each report's distinct drugs as (isr, subset_no, d1, ..., dk)."""
    report_drugs = (
        drugs.filter(col("isr").isNotNull())
        .groupBy("isr")
        .agg(collect_sorted_set("name").alias("drug_names"))
    )
    return explode_subsets(report_drugs, "drug_names", k, number="subset_no").drop(
        "drug_names"
    )
