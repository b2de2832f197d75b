"""Likelihoods, fitting and diagnostics for the prior, computed on the registry triples."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, least, lit, posexplode

from signalmine.functions.marginal import log_nb_pmf, nb_gradient, nb_tail
from signalmine.functions.special import flush_to_zero
from signalmine.model import diagnostics, fitting, likelihood
from signalmine.model.group_fits import fit_prior_per_group
from signalmine.operators.squash import select_fit_points, to_triple_points
from signalmine.plans.stages import write_fit, store_squashed
from signalmine.prior import TEXTBOOK_PRIOR, Prior, components
from signalmine.queries import inputs, squashing
from signalmine.schemas import FITTED_PRIOR, TRIPLE_COLUMNS
from signalmine.scratch import materialize
from signalmine.session import create_local_df
from signalmine.settings import Scoring


def truncated_count_probabilities(
    spark: SparkSession, data_dir: str, prior: Prior = TEXTBOOK_PRIOR
) -> DataFrame:
    """Compute the tail mass at minimum support and the truncated log PMF per triple and component."""

    def build_probability_columns(alpha: float, beta: float) -> list[Column]:
        log_tail = nb_tail("expected", alpha, beta, Scoring.min_support).log_mass
        log_truncated = least(
            log_nb_pmf("actual", "expected", alpha, beta) - log_tail, lit(0.0)
        )
        return [exp(log_tail).alias("tail_mass"), log_truncated.alias("log_truncated")]

    component_structs = [
        F.struct(*build_probability_columns(*params)) for params in components(prior)
    ]
    return _explode_components(
        inputs.supported_totals(spark, data_dir), component_structs
    )


def count_probability_gradients(
    spark: SparkSession, data_dir: str, prior: Prior = TEXTBOOK_PRIOR
) -> DataFrame:
    """Compute log PMF and log tail gradients with respect to alpha and beta, per triple and component."""
    component_structs = [
        nb_gradient("actual", "expected", *params, Scoring.min_support)
        for params in components(prior)
    ]
    gradients = _explode_components(
        inputs.supported_totals(spark, data_dir), component_structs
    )
    gradient_columns = gradients.drop(*TRIPLE_COLUMNS, "component").columns
    return gradients.withColumns(
        {name: flush_to_zero(name) for name in gradient_columns}
    )


def prior_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate prior's log-likelihood on the squashed table."""
    points = squashing.fit_points(spark, data_dir)
    return likelihood.log_likelihood(points, inputs.priors(spark, data_dir))


def component_responsibilities(
    spark: SparkSession, data_dir: str, prior: Prior = TEXTBOOK_PRIOR
) -> DataFrame:
    """Compute the first mixture component's responsibility for each squashed point."""
    return likelihood.responsibilities(squashing.fit_points(spark, data_dir), prior)


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood gradient over all supported triples, per candidate prior and component."""
    points = to_triple_points(inputs.supported_totals(spark, data_dir))
    return likelihood.likelihood_score(points, inputs.priors(spark, data_dir))


def fit_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the prior to the stored squashed table from 20 random starts and save the best fit for scoring."""
    run_folder = inputs.create_run_folder(spark)
    squashed = store_squashed(inputs.registry_totals(spark, data_dir), run_folder)
    points = select_fit_points(squashed)
    return write_fit(squashed, run_folder, fitting.random_starts()).withColumns(
        {
            "n_points": points.select(count("*")).scalar(),
            "total_weight": points.select(F.sum("w")).scalar(),
        }
    )


def fit_em_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run EM on the squashed table, using each candidate prior as a starting point."""
    points = materialize(squashing.fit_points(spark, data_dir), "points")
    return fitting.fit_em(points, inputs.priors(spark, data_dir))


def fit_prior_unsquashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the prior to all supported triples without squashing and return the best fit."""
    points = to_triple_points(inputs.supported_totals(spark, data_dir))
    fit = fitting.fit_best(points, fitting.random_starts())
    rows = [(*astuple(fit.prior), fit.loglik, points.count())] if fit else []
    return create_local_df(spark, rows, f"{FITTED_PRIOR.ddl}, n_rows bigint")


def fit_prior_per_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single-component prior for each reaction with at least ten supported triples."""
    points = to_triple_points(inputs.supported_totals(spark, data_dir), "reac")
    return fit_prior_per_group(points, "reac", Scoring.min_support)


def cross_validate_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation, evaluating each fit on held-out drug pairs."""
    return diagnostics.cross_validate(inputs.registry_totals(spark, data_dir))


def squash_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log-likelihood of the squashed bins with that of the original triples."""
    return diagnostics.squash_fidelity(
        inputs.registry_totals(spark, data_dir), TEXTBOOK_PRIOR
    )


def prior_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed number of triples at each count with the number the prior predicts."""
    return diagnostics.goodness_of_fit(
        inputs.registry_totals(spark, data_dir), TEXTBOOK_PRIOR
    )


def _explode_components(totals: DataFrame, structs: list[Column]) -> DataFrame:
    """Explode the two component structs into one row per triple and component, flattening their fields."""
    wide = totals.select(
        *TRIPLE_COLUMNS,
        *(struct.alias(f"of{j}") for j, struct in enumerate(structs, 1)),
    )
    exploded = wide.select(*TRIPLE_COLUMNS, posexplode(array("of1", "of2")))
    return exploded.select(
        *TRIPLE_COLUMNS, (col("pos") + 1).alias("component"), "col.*"
    )
