"""Drug co-occurrence estimates and frequent itemsets for sizing a screen before running it."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    sort_array,
)

from signalmine.functions.arrays import choose, collect_sorted_set
from signalmine.operators.counts import drug_pair_counts, drug_reaction_counts
from signalmine.operators.reports import union_by_name
from signalmine.operators.subsets import explode_subsets
from signalmine.scratch import materialize_with_metrics

# 8,192 registers: a standard error of about 1.2%, and nearly exact for small sets.
_SKETCH_BITS = 13


def frequent_drug_sets(
    baskets: DataFrame, min_reports: int = 5, support_denominator: int = 2000
) -> DataFrame:
    """Return (drug_set, n_drugs, n_reports) for frequent itemsets of two or more drugs.

    An itemset must occur in at least ``min_reports`` baskets and at least
    ``1 / support_denominator`` of all baskets. Its drug names are joined by ``$``.
    """
    n_baskets = baskets.count()
    min_count = max(min_reports, -(-n_baskets // support_denominator))
    # Subtract half a report so that FPGrowth rounds its threshold up to exactly min_count.
    support_fraction = (min_count - 0.5) / max(n_baskets, min_count)
    fp_growth = FPGrowth(itemsCol="drug_names", minSupport=support_fraction)
    itemsets = fp_growth.fit(baskets.select("drug_names")).freqItemsets
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), "$").alias("drug_set"),
        size("items").alias("n_drugs"),
        col("freq").alias("n_reports"),
    )


def frequent_triples(
    drugs: DataFrame, reactions: DataFrame, support_denominator: int = 5000
) -> DataFrame:
    """Return (d1, d2, reac, n_reports, total) for frequent triples.

    A triple is frequent if it accounts for at least ``1 / support_denominator`` of all triple
    occurrences. Apriori pruning avoids counting every triple: all three pairs of a frequent triple
    are frequent too, and at most ``support_denominator`` drug pairs and twice as many drug-reaction
    pairs can be frequent, regardless of data size. Those pairs are broadcast, and exact counts are
    computed only for the triples they form.
    """
    reports = _group_by_report(drugs, reactions).agg(
        collect_sorted_set("name").alias("drug_names"),
        collect_sorted_set("code").alias("codes"),
    )
    n_triples = choose(size("drug_names"), 2) * size("codes")
    baskets, metrics = materialize_with_metrics(
        reports.filter(n_triples > 0), "baskets", total=F.sum(n_triples)
    )
    total = lit(metrics["total"] or 0).cast("long")
    is_frequent = col("n_reports") * support_denominator >= total

    drug_pairs = broadcast(drug_pair_counts(baskets).filter(is_frequent))
    triples = (
        explode_subsets(baskets, "drug_names", 2)
        .join(drug_pairs, ["d1", "d2"], "left_semi")
        .withColumn("reac", explode("codes"))
    )
    drug_reactions = drug_reaction_counts(baskets).filter(is_frequent)
    for drug_column in ("d1", "d2"):
        pairs = broadcast(drug_reactions.withColumnRenamed("drug", drug_column))
        triples = triples.join(pairs, [drug_column, "reac"], "left_semi")
    counts = triples.groupBy("d1", "d2", "reac").agg(count("*").alias("n_reports"))
    return counts.filter(is_frequent).withColumn("total", total)


def estimate_drug_reach(drugs: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return (drug, n_rows, n_reports, n_partners, n_reactions); the last two are approximate.

    HyperLogLog sketches of names and codes are built once per report and merged per drug, so the
    cost is linear in a report's drugs even though every pair of them co-occurs.
    """
    reports = _group_by_report(drugs, reactions).agg(
        collect_set("name").alias("drug_names"),
        hll_sketch_agg("name", _SKETCH_BITS).alias("name_sketch"),
        hll_sketch_agg("code", _SKETCH_BITS).alias("code_sketch"),
    )

    def estimate_distinct_count(sketch_column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_column))

    drug_stats = (
        reports.withColumn("drug", explode("drug_names"))
        .groupBy("drug")
        .agg(
            count("*").alias("n_reports"),
            (estimate_distinct_count("name_sketch") - 1).alias("n_partners"),
            estimate_distinct_count("code_sketch").alias("n_reactions"),
        )
    )
    rows_by_drug = drugs.dropna(subset="isr").groupBy(col("name").alias("drug"))
    return rows_by_drug.agg(count("*").alias("n_rows")).join(drug_stats, "drug")


def _group_by_report(drugs: DataFrame, reactions: DataFrame) -> GroupedData:
    rows = union_by_name(
        drugs.select("isr", "name").dropna(), reactions.select("isr", "code").dropna()
    )
    return rows.groupBy("isr")
