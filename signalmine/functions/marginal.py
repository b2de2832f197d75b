"""The marginal distribution of a count under one gamma component.

A count ``n`` is Poisson with mean ``ratio * e``, and the ratio is gamma with shape ``alpha`` and
rate ``beta``, which makes ``n`` negative binomial. Results are computed in log space, and are
null where ``e`` is null or not positive.
"""

from __future__ import annotations

from itertools import accumulate
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from signalmine.functions import kernels
from signalmine.functions.special import (
    Number,
    as_double,
    digamma,
    log_gamma,
    log_gamma_ratio,
)

# The unrolled tail expressions grow with n_min; above this limit a NumPy UDF is used instead.
_MAX_UNROLLED_N_MIN = 4


def valid_expected_count(e: Number) -> Column:
    """Cast an expected count to double, returning null unless it is positive."""
    e = as_double(e)
    return when(e > 0, e)


def log_nb_pmf(n: Number, e: Number, alpha: Number, beta: Number) -> Column:
    """Compute ln P(count = n)."""
    coefficient = log_gamma_ratio(n, alpha, 1.0) - log_gamma(alpha)
    n = as_double(n)
    e = valid_expected_count(e)
    alpha = as_double(alpha)
    beta = as_double(beta)
    return coefficient - n * log1p(beta / e) - alpha * log1p(e / beta)


def nb_pmf(n: Number, e: Number, alpha: Number, beta: Number) -> Column:
    """Compute P(count = n)."""
    return exp(log_nb_pmf(n, e, alpha, beta))


class TailTerms(NamedTuple):
    """ln P(count >= n_min) and its derivatives with respect to alpha and beta."""

    log_mass: Column
    d_alpha: Column
    d_beta: Column


def nb_tail(e: Number, alpha: Number, beta: Number, n_min: int) -> TailTerms:
    """Compute ln P(count >= n_min) and its derivatives, accurately even for very small tails.

    Normally the mass of counts 1 to ``n_min - 1`` is subtracted from P(count >= 1). Where fast
    decay would cause catastrophic cancellation, the first few tail terms are summed instead.
    """
    decay_threshold, n_terms = kernels.plan_tail_summation(n_min)
    e, beta = valid_expected_count(e), as_double(beta)
    if n_min > _MAX_UNROLLED_N_MIN:
        return _nb_tail_vectorized(e, as_double(alpha), beta, n_min)
    # Keep a constant alpha as a Python float so that its coefficients are constants too.
    alpha = alpha if isinstance(alpha, float) else as_double(alpha)
    success_prob = e / (beta + e)
    neg_log_q = log1p(e / beta)

    # f(k) / f(0) is coefficients[k - 1] * success_prob^k; d_coefficients are derivatives in alpha.
    indices = range(n_min - 1 + n_terms)
    coefficients = list(accumulate(((alpha + k) / (k + 1) for k in indices), mul))
    d_coefficients = list(
        map(mul, coefficients, accumulate(1 / (alpha + k) for k in indices))
    )

    def sum_head(terms: list) -> Column:
        return kernels.evaluate_polynomial(success_prob, [0.0, *terms[: n_min - 1]])

    def sum_tail(terms: list) -> Column:
        return as_double(kernels.evaluate_polynomial(success_prob, terms[n_min - 1 :]))

    log_p_zero = -neg_log_q * alpha
    log_scale = log_p_zero + log(success_prob) * n_min
    mass = -expm1(log_p_zero) - exp(log_p_zero) * sum_head(coefficients)
    d_mass = exp(log_p_zero) * (
        neg_log_q * (1.0 + sum_head(coefficients)) - sum_head(d_coefficients)
    )
    series = sum_tail(coefficients)

    decay_ratio = success_prob * greatest(
        as_double((alpha + n_min) / (n_min + 1)), lit(1.0)
    )
    decays_fast = decay_ratio < decay_threshold
    log_mass = when(decays_fast, log_scale + log(series)).otherwise(log(mass))
    return TailTerms(
        log_mass,
        when(decays_fast, sum_tail(d_coefficients) / series - neg_log_q).otherwise(
            d_mass / mass
        ),
        exp(log_scale - log_mass) * coefficients[n_min - 1] * -n_min / beta,
    )


def _nb_tail_vectorized(
    e: Column, alpha: Column, beta: Column, n_min: int
) -> TailTerms:
    @arrow_udf("log_mass double, by_log_alpha double, by_log_beta double")
    def tail_terms(*columns: pa.Array) -> pa.Array:
        values = (column.to_numpy(zero_copy_only=False) for column in columns)
        terms = [
            pa.array(row, from_pandas=True)
            for row in kernels.nb_tail_terms(*values, n_min)
        ]
        return pa.StructArray.from_arrays(
            terms[:3], ["log_mass", "by_log_alpha", "by_log_beta"]
        )

    tail = tail_terms(e, alpha, beta)
    return TailTerms(tail.log_mass, tail.by_log_alpha / alpha, tail.by_log_beta / beta)


def log_truncated_nb_pmf(
    n: Number, e: Number, alpha: Number, beta: Number, n_min: int
) -> Column:
    """Compute ln P(count = n | count >= n_min), which corrects for a minimum-support filter."""
    return log_nb_pmf(n, e, alpha, beta) - nb_tail(e, alpha, beta, n_min).log_mass


def truncated_nb_pmf(
    n: Number, e: Number, alpha: Number, beta: Number, n_min: int
) -> Column:
    """Compute P(count = n | count >= n_min)."""
    return exp(log_truncated_nb_pmf(n, e, alpha, beta, n_min))


def nb_score(
    n: Number, e: Number, alpha: Number, beta: Number
) -> tuple[Column, Column]:
    """Return the derivatives of ln P(count = n) with respect to alpha and beta."""
    digamma_alpha = digamma(alpha)
    n = as_double(n)
    e = valid_expected_count(e)
    alpha = as_double(alpha)
    beta = as_double(beta)
    return digamma(alpha + n) - digamma_alpha - log1p(e / beta), (
        alpha * e / beta - n
    ) / (beta + e)


def nb_gradient(
    n: Number, e: Number, alpha: Number, beta: Number, n_min: int
) -> Column:
    """Return a struct of the derivatives of ln f and ln g, for f = P(n) and g = P(count >= n_min).

    Logarithmic derivatives remain valid where f underflows; multiply by f or g for ordinary ones.
    """
    d_alpha, d_beta = nb_score(n, e, alpha, beta)
    tail = nb_tail(e, alpha, beta, n_min)
    return struct(
        d_alpha.alias("dlogf_alpha"),
        d_beta.alias("dlogf_beta"),
        tail.d_alpha.alias("dlogg_alpha"),
        tail.d_beta.alias("dlogg_beta"),
    )
