"""The posterior of a reporting ratio, given an actual count ``n`` and an expected count ``e``.

It mixes the gammas (alpha + n, beta + e) of the prior's two components (DuMouchel and Pregibon,
"Empirical Bayes screening for multi-item associations", 2001). Every function returns null where
``n`` or ``e`` is null or ``e`` is not positive. Only the CDF and the credible bounds of a
two-component mixture use Arrow UDFs; everything else runs in the JVM.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, log, log1p, when

from signalmine.functions import kernels
from signalmine.functions.marginal import valid_expected_count
from signalmine.functions.special import (
    Number,
    as_double,
    digamma,
    gamma_quantile,
    log_gamma,
    log_gamma_ratio,
    log_weight,
    logistic,
)
from signalmine.prior import AnyPrior, Prior, components
from signalmine.settings import BoundParameterization

BOUND_NOT_FOUND = -1.0


def reporting_ratio(n: Number, e: Number) -> Column:
    """Compute the ratio of actual to expected count, without shrinkage."""
    return as_double(n) / valid_expected_count(e)


def posterior_weight(n: Number, e: Number, prior: AnyPrior) -> Column:
    """Compute the posterior probability of component 1, even where both likelihoods underflow."""
    n, e = as_double(n), valid_expected_count(e)
    alpha1 = prior.alpha1
    beta1 = prior.beta1
    alpha2 = prior.alpha2
    beta2 = prior.beta2
    log_likelihood_ratio = (
        log_gamma_ratio(n, alpha1, alpha2)
        - (log_gamma(alpha1) + log1p(e / beta1) * alpha1)
        + (log_gamma(alpha2) + log1p(e / beta2) * alpha2)
        + n * (log1p(beta2 / e) - log1p(beta1 / e))
    )
    return logistic(
        log_weight(prior.p) - log_weight(1 - prior.p) + log_likelihood_ratio
    )


def ebgm(n: Number, e: Number, prior: AnyPrior) -> Column:
    """Compute the empirical-Bayes geometric mean, which shrinks ratios based on small counts."""

    def expected_log(alpha: Number, beta: Number) -> Column:
        return digamma(as_double(n) + alpha) - log(_posterior_rate(e, beta, "rate"))

    if single_component := _get_single_component(prior):
        return exp(expected_log(*single_component))
    mean_log1, mean_log2 = (expected_log(*component) for component in components(prior))
    return exp(mean_log2 + posterior_weight(n, e, prior) * (mean_log1 - mean_log2))


def posterior_density(
    ratio: Number,
    n: Number,
    e: Number,
    prior: AnyPrior,
    posterior: BoundParameterization = "rate",
) -> Column:
    """Compute the posterior density at a positive ``ratio``."""
    ratio = as_double(ratio)
    weight, shape1, rate1, shape2, rate2 = _posterior_mixture(n, e, prior, posterior)

    def gamma_pdf(shape: Column, rate: Column) -> Column:
        return exp(
            shape * log(rate * ratio) - rate * ratio - log_gamma(shape) - log(ratio)
        )

    return weight * gamma_pdf(shape1, rate1) + (1.0 - weight) * gamma_pdf(shape2, rate2)


def posterior_cdf(
    ratio: Number,
    n: Number,
    e: Number,
    prior: AnyPrior,
    posterior: BoundParameterization = "rate",
) -> Column:
    """Compute the posterior probability that the true ratio is at most ``ratio``."""

    @arrow_udf("double")
    def mixture_cdf(*columns: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        is_positive = values[0] > 0
        cdf, _ = kernels.mixture_cdf(
            np.where(values[0] <= 0, 1.0, values[0]), values[1:]
        )
        return pa.array(cdf * is_positive, from_pandas=True)

    return mixture_cdf(as_double(ratio), *_posterior_mixture(n, e, prior, posterior))


def credible_bound(
    n: Number,
    e: Number,
    prior: AnyPrior,
    level: float = 0.05,
    posterior: BoundParameterization = "rate",
    cap: float | None = None,
) -> Column:
    """Compute the ``level`` quantile of the posterior (EB05 by default).

    If ``cap`` is set, bounds above it are returned as ``BOUND_NOT_FOUND``.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie strictly between 0 and 1, not {level}")

    def mixture_quantile(*columns: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        return pa.array(kernels.mixture_quantile(level, values), from_pandas=True)

    if single_component := _get_single_component(prior):
        alpha, beta = single_component
        bound = gamma_quantile(n, alpha, level) / _posterior_rate(e, beta, posterior)
    else:
        bound = arrow_udf(mixture_quantile, "double")(
            *_posterior_mixture(n, e, prior, posterior)
        )
    return bound if cap is None else when(bound > cap, BOUND_NOT_FOUND).otherwise(bound)


def _get_single_component(prior: AnyPrior) -> tuple[float, float] | None:
    if isinstance(prior, Prior) and prior.p in (0, 1):
        return components(prior)[0 if prior.p == 1 else 1]
    return None


def _posterior_rate(
    e: Number, beta: Number, posterior: BoundParameterization
) -> Column:
    if posterior not in ("rate", "scale"):
        raise ValueError(f"posterior must be 'rate' or 'scale', not {posterior!r}")
    updated_beta = valid_expected_count(e) + beta
    return updated_beta if posterior == "rate" else 1.0 / updated_beta


def _posterior_mixture(
    n: Number, e: Number, prior: AnyPrior, posterior: BoundParameterization
) -> list[Column]:
    """Return the posterior parameters as (weight, shape1, rate1, shape2, rate2)."""
    mixture = [posterior_weight(n, e, prior)]
    for alpha, beta in components(prior):
        mixture += [as_double(n) + alpha, _posterior_rate(e, beta, posterior)]
    return mixture
