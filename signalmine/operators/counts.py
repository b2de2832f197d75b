"""Count reports per stratum and aggregate the counts into actual and expected totals.

A *cell* is one combination of drugs and a reaction in one stratum, with its own count and its
marginal counts. This module builds cells by joining count tables that can be stored separately;
:mod:`signalmine.operators.direct_counts` computes the same cells with much less shuffling.
"""

from __future__ import annotations

import re
from functools import partial, reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, explode, try_divide

from signalmine.functions.text import null_safe_join_key
from signalmine.operators.dealing import (
    TASK_COLUMN,
    StratumPartitionPlan,
    shuffle_and_explode_subsets,
    plan_reaction_partitions,
    explode_local_subsets,
)
from signalmine.operators.reports import get_stratum_columns
from signalmine.operators.skew import skew_lookup_join, copartitioned_lookup_join
from signalmine.operators.subsets import drug_columns, explode_subsets
from signalmine.schemas import TRIPLE_COLUMNS
from signalmine.scratch import materialize
from signalmine.session import run_concurrently

# Typical number of cells per report; only affects how finely hot keys are salted.
CELLS_PER_REPORT = 20


def count_reports_by_key(
    df: DataFrame, keys: list[str], output_column: str = "n_reports"
) -> DataFrame:
    """Count rows per key. Items are unique within a basket, so this counts distinct reports."""
    return df.groupBy(*keys).agg(count("*").alias(output_column))


def stratum_counts(baskets: DataFrame) -> DataFrame:
    """Count reports per stratum."""
    return count_reports_by_key(baskets, get_stratum_columns(baskets))


def drug_counts(baskets: DataFrame) -> DataFrame:
    """Count reports per stratum and drug."""
    exploded = baskets.withColumn("drug", explode("drug_names"))
    return count_reports_by_key(exploded, [*get_stratum_columns(baskets), "drug"])


def reaction_counts(baskets: DataFrame) -> DataFrame:
    """Count reports per stratum and reaction."""
    exploded = baskets.withColumn("reac", explode("codes"))
    return count_reports_by_key(exploded, [*get_stratum_columns(baskets), "reac"])


def drug_reaction_counts(baskets: DataFrame) -> DataFrame:
    """Count reports per stratum, drug and reaction."""
    return _count_combinations(baskets, 1).withColumnRenamed("d1", "drug")


def drug_pair_counts(baskets: DataFrame) -> DataFrame:
    """Count reports per stratum and drug pair."""
    pairs = explode_subsets(baskets.drop("codes"), "drug_names", 2)
    return count_reports_by_key(pairs, [*get_stratum_columns(baskets), "d1", "d2"])


def explode_report_triples(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per triple, adding ``d1``, ``d2`` and ``reac``."""
    compacted = baskets.withColumn("drug_names", array_compact("drug_names"))
    return explode_subsets(compacted, "drug_names", 2).withColumn(
        "reac", explode("codes")
    )


def triple_counts(baskets: DataFrame) -> DataFrame:
    """Count reports per stratum, drug pair and reaction."""
    return _count_combinations(
        baskets.withColumn("drug_names", array_compact("drug_names")), 2
    )


def _count_combinations(baskets: DataFrame, n_drugs: int) -> DataFrame:
    stratum_columns = get_stratum_columns(baskets)
    plan = StratumPartitionPlan(baskets, n_drugs)
    reac = explode("codes").alias("reac")

    def count_within_partitions(df: DataFrame) -> DataFrame:
        return count_reports_by_key(
            df, [TASK_COLUMN, *stratum_columns, *drug_columns(n_drugs), "reac"]
        ).drop(TASK_COLUMN)

    unskewed_counts = count_within_partitions(
        explode_local_subsets(plan.send_whole(plan.whole).select("*", reac), n_drugs)
    )
    if not plan.cuts_keys:
        return unskewed_counts
    skewed_rows = plan.crowded.select(*stratum_columns, "drug_names", reac)
    return unskewed_counts.union(
        count_within_partitions(
            shuffle_and_explode_subsets(
                skewed_rows, plan_reaction_partitions(plan.crowded, n_drugs), n_drugs
            )
        )
    )


def attach_marginals(
    triples: DataFrame, strata: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Join the triple, stratum, drug and reaction counts into cells, dropping null reactions."""
    stratum_columns = get_stratum_columns(strata)
    join_key = stratum_key(strata).alias("_stratum")
    strata, drugs, reactions = (
        table.select(join_key, "*").drop(*stratum_columns)
        for table in (strata, drugs, reactions)
    )
    # Attach stratum sizes to the reaction counts to save one join against the cells.
    stratum_sizes = strata.filter(col("n_reports") > 1).toDF("_stratum", "total_count")
    reactions = reactions.withColumnRenamed("n_reports", "reac_count")
    drugs, reactions = run_concurrently(
        triples.sparkSession,
        partial(counts_above_one, drugs),
        lambda: materialize(
            skew_lookup_join(
                reactions, stratum_sizes, ["_stratum"], load=col("total_count")
            ),
            "marginals",
        ),
    )
    cells = triples.withColumnRenamed("n_reports", "dr_count").select(join_key, "*")
    cells = cells.filter(col("reac").isNotNull())
    drug_lookups = [
        drugs.withColumnsRenamed({"drug": drug, "n_reports": f"{drug}_count"})
        for drug in ("d1", "d2")
    ]
    cells = copartitioned_lookup_join(
        cells, "_stratum", dict(zip(TRIPLE_COLUMNS, [*drug_lookups, reactions]))
    )
    count_columns = [f"{name}_count" for name in ("total", *TRIPLE_COLUMNS)]
    return cells.fillna(1, count_columns).select(
        *stratum_columns, *TRIPLE_COLUMNS, "dr_count", *count_columns
    )


def with_expected_count(cells: DataFrame) -> DataFrame:
    """Add ``expected``: the cell's count if its items were independent within the stratum."""
    items = get_item_columns(cells)
    product = reduce(mul, (col(f"{item}_count").cast("double") for item in items))
    return cells.withColumn(
        "expected", try_divide(product, F.pow("total_count", len(items) - 1))
    )


def aggregate_actual_expected(cells: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the ``actual`` and ``expected`` counts per combination and ``group_columns``.

    Only strata in which the combination occurs contribute to ``expected``; see
    :func:`signalmine.operators.baselines.all_strata_baseline` for the sum over all strata.
    """
    return (
        with_expected_count(cells)
        .groupBy(*group_columns, *get_item_columns(cells))
        .agg(F.sum("dr_count").alias("actual"), F.sum("expected").alias("expected"))
    )


def stratum_key(baskets: DataFrame) -> Column:
    """Combine the stratum columns into a single null-safe join key."""
    return null_safe_join_key(*get_stratum_columns(baskets))


def get_item_columns(cells: DataFrame) -> list[str]:
    """Return the drug column names of ``cells``, followed by ``reac``."""
    return [*(name for name in cells.columns if re.fullmatch(r"d\d+", name)), "reac"]


def counts_above_one(counts: DataFrame) -> DataFrame:
    """Materialize counts above 1. These are rare in sparse strata, and a missing row implies 1."""
    return materialize(counts.filter(col("n_reports") > 1), "marginals")
