"""Prior diagnostics: goodness of fit, cross-validation and approximation error from squashing."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    exp,
    explode,
    least,
    lit,
    sequence,
    when,
)

from signalmine.functions.marginal import log_nb_pmf, nb_tail
from signalmine.model.fitting import fit_models, random_starts
from signalmine.model.likelihood import total_loglik, under_each_prior, with_likelihood
from signalmine.operators.reports import union_by_name
from signalmine.operators.scoring import min_support
from signalmine.operators.squash import to_bin_points, squash, to_triple_points
from signalmine.prior import Prior, RowPrior, components
from signalmine.schemas import PRIOR_DDL
from signalmine.scratch import materialize
from signalmine.session import create_local_df
from signalmine.settings import Scoring


def squash_fidelity(
    totals: DataFrame, prior: Prior, q: int = 11, n_min: int = Scoring.min_support
) -> DataFrame:
    """Compare the log-likelihood of the triples and of their squashed bins for each actual count."""
    points = union_by_name(
        to_triple_points(min_support(totals, n_min)),
        to_bin_points(squash(totals, q, n_min)),
    )
    is_bin = col("bin").isNotNull()
    weighted_loglik = col("w") * col("loglik")
    return (
        with_likelihood(points, prior, n_min)
        .groupBy(col("n").alias("actual"))
        .agg(
            count_if(~is_bin).alias("n_rows"),
            count_if(is_bin).alias("n_bins"),
            F.sum(when(~is_bin, weighted_loglik)).alias("loglik_rows"),
            F.sum(when(is_bin, weighted_loglik)).alias("loglik_squashed"),
        )
    )


def goodness_of_fit(
    totals: DataFrame, prior: Prior, n_min: int = Scoring.min_support, n_max: int = 20
) -> DataFrame:
    """Return (k, observed, predicted): the number of triples per actual count, capped at ``n_max``."""
    tail_cols, probability = {}, lit(0.0)
    for j, (params, weight) in enumerate(
        zip(components(prior), (prior.p, 1 - prior.p))
    ):
        tail_cols[f"log_tail{j}"] = nb_tail("expected", *params, n_min).log_mass
        probability += weight * exp(
            log_nb_pmf("k", "expected", *params) - col(f"log_tail{j}")
        )
    histogram_df = (
        min_support(totals, n_min)
        .withColumns(tail_cols)
        .withColumn("k", explode(sequence(lit(n_min), lit(n_max))))
        .groupBy("k")
        .agg(count_if(least("actual", lit(n_max)) == col("k")), F.sum(probability))
    )
    frequencies = {k: (0, 0.0) for k in range(n_min, n_max + 1)}
    frequencies.update(
        (k, (observed, predicted)) for k, observed, predicted in histogram_df.collect()
    )
    rows = [(k, *frequencies[k]) for k in range(n_min, n_max)]
    # The last bin is open-ended, so its prediction is the total minus the other bins' predictions.
    remainder = frequencies[n_max][0] + sum(
        observed - predicted for _, observed, predicted in rows
    )
    rows.append((n_max, frequencies[n_max][0], max(float(remainder), 0.0)))
    return create_local_df(
        totals.sparkSession, rows, "k int, observed bigint, predicted double"
    )


def cross_validate(
    totals: DataFrame, n_folds: int = 5, n_min: int = Scoring.min_support, seed: int = 0
) -> DataFrame:
    """Return each fold's prior, fitted on the other folds, with its train and test log-likelihoods.

    Folds are assigned by a checksum of the drug pair, so that a pair's correlated reactions never
    leak between the training and test sets.
    """
    fold = (crc32(concat_ws("$", "d1", "d2")) % n_folds).cast("int")
    supported_df = min_support(totals, n_min).withColumn("fold", fold)
    points = materialize(to_triple_points(supported_df, "fold"), "folds")
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold"))
    train_df = points.withColumn("model", explode(other_folds))
    fits = fit_models(train_df, random_starts(seed=seed), n_min)

    priors = {model: fit.prior for model, fit in fits.items()}
    test_df = under_each_prior(points, priors).filter(col("prior_id") == col("fold"))
    test_by_fold = with_likelihood(test_df, RowPrior.from_columns(), n_min).groupBy(
        "fold"
    )
    n_rows = points.count()
    rows = [
        (
            k,
            n_rows - n_test,
            n_test,
            *astuple(fits[k].prior),
            fits[k].loglik,
            test_loglik,
        )
        for k, n_test, test_loglik in sorted(
            test_by_fold.agg(count("*"), total_loglik()).collect()
        )
    ]
    return create_local_df(
        totals.sparkSession,
        rows,
        f"fold int, n_train bigint, n_test bigint, {PRIOR_DDL}, "
        "train_loglik double, test_loglik double",
    )
