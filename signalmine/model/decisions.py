"""Threshold and prior sensitivity analysis, and false discovery rate control for signals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from signalmine.functions.posterior import credible_bound, ebgm, posterior_cdf
from signalmine.model.likelihood import over_valid_priors, under_each_prior
from signalmine.operators.ordering import with_running_sums
from signalmine.operators.reports import union_by_name
from signalmine.operators.scoring import min_support
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.prior import DEFAULT_PRIOR, Prior, RowPrior
from signalmine.schemas import TRIPLE_COLUMNS
from signalmine.scratch import materialize
from signalmine.settings import SCALE_SCORING, Scoring

# Posterior probabilities are clamped to this minimum, so smaller values are treated as ties.
MIN_PROBABILITY = 1e-9


def threshold_sweep(
    totals: DataFrame,
    supports: Sequence[int] = (1, 2, 3, 5, 10),
    thresholds: Sequence[float] = (1, 2, 5),
    prior: Prior = DEFAULT_PRIOR,
) -> DataFrame:
    """Count triples, signals, pairs and drugs for each minimum support and threshold.

    ``n_scale`` counts the signals under the capped scale parameterization of the bound, and
    ``n_both`` counts those flagged under both parameterizations.
    """
    bounds = {
        "eb05": credible_bound("actual", "expected", prior),
        "scale": credible_bound(
            "actual", "expected", prior, 0.05, "scale", SCALE_SCORING.cap
        ),
    }
    support_col = explode(lit(list(supports))).alias("min_support")
    triples = (
        min_support(totals, min(supports))
        .withColumns(bounds)
        .select("d1", "d2", "actual", *bounds, support_col)
        .filter(col("actual") >= col("min_support"))
    )
    # A pair or drug has a signal if and only if its maximum bound meets the threshold.
    pairs = (
        triples.filter(col("eb05") >= min(thresholds))
        .groupBy("min_support", "d1", "d2")
        .agg(F.max("eb05").alias("pair_best"))
    )
    drugs = (
        pairs.withColumn("drug", explode(array("d1", "d2")))
        .groupBy("min_support", "drug")
        .agg(F.max("pair_best").alias("drug_best"))
    )
    placeholders = totals.sparkSession.range(1, numPartitions=1).select(support_col)

    def count_meeting_threshold(bound: Column) -> Column:
        return count_if(bound >= col("threshold"))

    return (
        union_by_name(placeholders, triples, pairs, drugs)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("min_support", "threshold")
        .agg(
            count("actual").alias("n_triples"),
            count_meeting_threshold(col("eb05")).alias("n_signals"),
            count_meeting_threshold(col("pair_best")).alias("n_pairs"),
            count_meeting_threshold(col("drug_best")).alias("n_drugs"),
            count_meeting_threshold(col("scale")).alias("n_scale"),
            count_meeting_threshold(least("eb05", "scale")).alias("n_both"),
        )
    )


def prior_sensitivity(
    supported_df: DataFrame, priors: DataFrame, threshold: float = Scoring.threshold
) -> DataFrame:
    """Return the triples flagged by any candidate prior, with their flag count and ``ebgm`` range.

    The lower bound meets the threshold if and only if at most 5% of the posterior lies below the
    threshold, so there is no need to solve for the bound.
    """
    prior = RowPrior.from_columns()
    is_flagged = posterior_cdf(threshold, "actual", "expected", prior) <= 0.05
    aggregations = {
        "n_priors": F.sum,
        "n_flagged": F.sum,
        "min_ebgm": F.min,
        "max_ebgm": F.max,
    }

    def aggregate_by_triple(df: DataFrame) -> DataFrame:
        return df.groupBy(*TRIPLE_COLUMNS).agg(
            *(fn(name).alias(name) for name, fn in aggregations.items())
        )

    def score_triples(prior_batch: Mapping[int, Prior]) -> DataFrame:
        scored_df = under_each_prior(
            repartition_across_tasks(supported_df, *TRIPLE_COLUMNS), prior_batch
        ).select(
            *TRIPLE_COLUMNS,
            lit(1).alias("n_priors"),
            is_flagged.cast("int").alias("n_flagged"),
            ebgm("actual", "expected", prior).alias("min_ebgm"),
        )
        return aggregate_by_triple(scored_df.withColumn("max_ebgm", col("min_ebgm")))

    return aggregate_by_triple(over_valid_priors(priors, score_triples)).filter(
        col("n_flagged") > 0
    )


def false_discovery_ranking(
    supported_df: DataFrame,
    prior: Prior,
    max_fdr: float = 0.05,
    null_ratio: float = 2.0,
) -> DataFrame:
    """Return (d1, d2, reac, p_null, fdr) for the largest set with expected FDR at most ``max_fdr``.

    ``p_null`` is the posterior probability that the ratio is at most ``null_ratio``, and ``fdr`` is
    its mean over all triples with an equal or lower ``p_null``. Ties are kept or dropped together.
    """
    null_cdf = posterior_cdf(null_ratio, "actual", "expected", prior)
    p_null = greatest(null_cdf, lit(MIN_PROBABILITY)).alias("p_null")
    scored_df = materialize(supported_df.select(*TRIPLE_COLUMNS, p_null), "p-null")
    n_tied = col("n_tied")
    running_totals = with_running_sums(
        scored_df.groupBy("p_null").agg(count("*").alias("n_tied")),
        ["p_null"],
        n_listed=n_tied,
        n_false=n_tied * col("p_null"),
    )
    fdr = least(col("n_false") / col("n_listed"), "p_null").alias("fdr")
    accepted_df = running_totals.select("p_null", "n_tied", fdr).filter(
        col("fdr") <= max_fdr
    )
    return skew_lookup_join(scored_df, accepted_df, ["p_null"], load=n_tied).select(
        *TRIPLE_COLUMNS, "p_null", "fdr"
    )
