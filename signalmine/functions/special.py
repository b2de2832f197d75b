"""Log-gamma, digamma and gamma quantiles as native Spark expressions.

Spark has none of them built in. Using only arithmetic keeps them within whole-stage codegen.
"""

from __future__ import annotations

import math
from functools import lru_cache, reduce
from operator import add, mul
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, greatest, lit, log, log1p, sqrt, when

from signalmine.functions import kernels
from signalmine.functions.arrays import literal_array
from signalmine.functions.kernels import SHIFT, evaluate_polynomial, stirling_remainder

Number = Column | str | float

# At or above this count, the Cornish-Fisher expansion gives a gamma quantile to about 1e-10.
_TABULATED_COUNTS = 128


def as_double(value: Number) -> Column:
    """Convert a column, column name or constant to a double column."""
    if isinstance(value, (int, float)):
        return lit(float(value))
    return (col(value) if isinstance(value, str) else value).cast("double")


def _rising_factorial(x: Column) -> Column:
    return reduce(mul, (x + float(step) for step in range(1, SHIFT)), x)


def log_gamma(x: Number) -> Column:
    """Compute ln Gamma(x) for positive x."""
    if isinstance(x, (int, float)):
        return lit(math.lgamma(x))
    x = as_double(x)
    z = x + float(SHIFT)
    stirling = (z - 0.5) * log(z) - z + 0.5 * math.log(2 * math.pi)
    return stirling + stirling_remainder(z) - log(_rising_factorial(x))


def log_gamma_ratio(n: Number, a: Number, b: Number) -> Column:
    """Compute ln(Gamma(n + a) / Gamma(n + b)), avoiding catastrophic cancellation for large n."""
    n, a, b = as_double(n), as_double(a), as_double(b)
    delta = a - b
    z_a = n + (a + float(SHIFT))
    z_b = n + (b + float(SHIFT))
    stirling = (z_b - 0.5) * log1p(delta / z_b) + delta * (log(z_a) - 1.0)
    remainder = stirling_remainder(z_a) - stirling_remainder(z_b)
    return (
        stirling + remainder - log(_rising_factorial(n + a) / _rising_factorial(n + b))
    )


def digamma(x: Number) -> Column:
    """Compute the derivative of ln Gamma(x) for positive x."""
    if isinstance(x, (int, float)):
        return lit(float(kernels.digamma(x)))
    x = as_double(x)
    z = x + float(SHIFT)
    inverse_square = 1.0 / (z * z)
    series = inverse_square * evaluate_polynomial(
        inverse_square, kernels.DIGAMMA_SERIES
    )
    shift_correction = reduce(add, (1.0 / (x + float(step)) for step in range(SHIFT)))
    return log(z) - 0.5 / z - series - shift_correction


def log_add_exp(a: Column, b: Column) -> Column:
    """Compute ln(exp(a) + exp(b)). At most one argument may be negative infinity."""
    return greatest(a, b) + log1p(exp(-F.abs(a - b)))


def log_weight(weight: Number) -> Column:
    """Compute ln(weight), returning negative infinity at zero, where Spark's log returns null."""
    weight = as_double(weight)
    return when(weight == 0, -math.inf).otherwise(log(weight))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds, which may be infinite, to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


@lru_cache
def _small_count_quantiles(alpha: float, level: float) -> list[float]:
    shapes = alpha + np.arange(_TABULATED_COUNTS)
    ones = np.ones(_TABULATED_COUNTS)
    return kernels.mixture_quantile(
        level, np.array([ones, shapes, ones, shapes, ones])
    ).tolist()


def gamma_quantile(count: Number, alpha: float, level: float) -> Column:
    """Compute the ``level`` quantile of a standard gamma with shape ``count + alpha``.

    Counts must be integers. Small counts use a lookup table precomputed while the plan is built;
    large ones use the Cornish-Fisher expansion.
    """
    count = as_double(count)
    z = NormalDist().inv_cdf(level)
    cornish_fisher = (
        1.0,
        z,
        (z**2 - 1) / 3,
        (z**3 - 7 * z) / 36,
        -(3 * z**4 + 7 * z**2 - 16) / 810,
        (9 * z**5 + 256 * z**3 - 433 * z) / 38880,
        (12 * z**6 - 243 * z**4 - 923 * z**2 + 1472) / 204120,
    )
    shape = count + alpha
    lookup_table = literal_array(_small_count_quantiles(alpha, level))
    return when(
        count < _TABULATED_COUNTS, get(lookup_table, count.cast("int"))
    ).otherwise(shape * evaluate_polynomial(1.0 / sqrt(shape), cornish_fisher))


def flush_to_zero(name: str, threshold: float = 1e-9) -> Column:
    """Replace values of column ``name`` whose magnitude is below ``threshold`` with 0."""
    return when(F.abs(name) < threshold, 0.0).otherwise(col(name)).alias(name)
