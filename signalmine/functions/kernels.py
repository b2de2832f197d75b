"""Vectorized NumPy gamma-family functions for the formulas that require iteration.

They run on Arrow batches inside tasks. The module is pickled by value, so executors need
NumPy but not this package.
"""

from __future__ import annotations

import sys
from statistics import NormalDist

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The asymptotic series are accurate to about 1e-14 once the argument is shifted up by this much.
SHIFT = 8
# Bernoulli numbers B2, B4, ..., B12, and the series coefficients derived from them.
BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730)
LOG_GAMMA_SERIES = tuple(b / (2 * k * (2 * k - 1)) for k, b in enumerate(BERNOULLI, 1))
DIGAMMA_SERIES = tuple(b / (2 * k) for k, b in enumerate(BERNOULLI, 1))

_SERIES_MAX_X = 20.0
_SERIES_TERMS = 70
_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(28)
_NEGLIGIBLE_LOG = 60.0
_MAX_TERMS_IN_MEMORY = 200_000


def evaluate_polynomial(x, coefficients):
    """Apply Horner's rule, lowest power first. ``x`` may be a number, array or Spark column."""
    result = coefficients[-1]
    for coefficient in reversed(coefficients[:-1]):
        result = x * result + coefficient
    return result


def stirling_remainder(z):
    """Compute the remainder term of Stirling's approximation to ln Gamma(z), for z >= ``SHIFT``."""
    return evaluate_polynomial(1 / (z * z), LOG_GAMMA_SERIES) / z


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute ln Gamma(x) for positive x."""
    z = x + SHIFT
    rising = np.prod([x + step for step in range(SHIFT)], axis=0)
    return (
        (z - 0.5) * np.log(z)
        - z
        + stirling_remainder(z)
        + np.log(np.sqrt(2 * np.pi) / rising)
    )


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the first derivative of :func:`log_gamma`."""
    z = x + SHIFT
    series = evaluate_polynomial(1 / (z * z), DIGAMMA_SERIES) / (z * z)
    return np.log(z) - 0.5 / z - series - sum(1 / (x + step) for step in range(SHIFT))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the second derivative of :func:`log_gamma`."""
    z = x + SHIFT
    series = evaluate_polynomial(1 / (z * z), BERNOULLI) / (z * z)
    return (1 + 0.5 / z + series) / z + sum(
        1 / (x + step) ** 2 for step in range(SHIFT)
    )


def _gamma_density_on_log_scale(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute x times the standard gamma density, avoiding cancellation for large shapes."""
    clamped_shape = np.maximum(shape, SHIFT)
    ratio = x / clamped_shape
    log_centred = clamped_shape * (np.log(ratio) - (ratio - 1)) + 0.5 * np.log(
        clamped_shape / (2 * np.pi)
    )
    log_direct = shape * np.log(x) - x - log_gamma(shape)
    return np.exp(
        np.where(
            shape < SHIFT, log_direct, log_centred - stirling_remainder(clamped_shape)
        )
    )


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard gamma CDF at positive x and its derivative with respect to ln x.

    Small x use the power series. Otherwise the nearer tail is integrated over ln x with
    fixed-order Gauss-Legendre quadrature, so the cost does not grow with the count.
    """
    slope = _gamma_density_on_log_scale(shape, x)
    cdf = np.empty_like(slope)

    is_small = x <= _SERIES_MAX_X
    a, xs = shape[is_small], x[is_small]
    series = np.ones_like(xs)
    for k in range(_SERIES_TERMS, 0, -1):
        series = 1 + series * xs / (a + k)
    cdf[is_small] = slope[is_small] * series / a

    a, xs = shape[~is_small], x[~is_small]
    distance = np.abs(xs - a)
    width = (
        2
        * _NEGLIGIBLE_LOG
        / (distance + np.hypot(distance, np.sqrt(2 * _NEGLIGIBLE_LOG * xs)))
    )
    half_width = np.where(xs > a, width, -width) / 2
    tail = np.zeros_like(xs)
    for node, weight in zip(_NODES, _NODE_WEIGHTS):
        offset = half_width * (node + 1)
        tail += weight * np.exp(a * offset - xs * np.expm1(offset))
    cdf[~is_small] = (xs > a) - slope[~is_small] * tail * half_width
    return np.clip(cdf, 0, 1), slope


def mixture_cdf(x: np.ndarray, mixture: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`gamma_cdf` for mixtures with rows (weight, shape1, rate1, shape2, rate2)."""
    weight, shape1, rate1, shape2, rate2 = mixture
    component1 = gamma_cdf(shape1, rate1 * x)
    component2 = gamma_cdf(shape2, rate2 * x)
    cdf, slope = weight * np.array(component1) + (1 - weight) * np.array(component2)
    return np.minimum(cdf, 1), slope


def mixture_quantile(level: float, mixture: np.ndarray) -> np.ndarray:
    """Invert :func:`mixture_cdf` by Newton steps on ln x, safeguarded by bisection."""
    weight = mixture[0]
    shapes = mixture[1::2]
    rates = mixture[2::2]
    # P(X <= x) <= x^a / Gamma(a + 1) bounds each component's quantile from below, and Cantelli's
    # inequality from both sides; the mixture's quantile lies between those of its components.
    floor = np.exp((np.log(level) + log_gamma(shapes + 1)) / shapes).clip(1e-300)
    lows = np.maximum(floor, shapes - np.sqrt(shapes * (1 - level) / level))
    highs = shapes + np.sqrt(shapes * level / (1 - level))
    low = np.log(lows / rates).min(axis=0)
    high = np.log(highs / rates).max(axis=0)

    cube_root = 1 - 1 / (9 * shapes) + NormalDist().inv_cdf(level) / np.sqrt(9 * shapes)
    guesses = np.log(np.clip(shapes * cube_root**3, lows, highs) / rates)
    root = weight * guesses[0] + (1 - weight) * guesses[1]

    active = np.flatnonzero(np.isfinite(root))
    for _ in range(200):
        if not active.size:
            break
        log_x = root[active]
        cdf, slope = mixture_cdf(np.exp(log_x), mixture[:, active])
        low[active] = lower = np.where(cdf < level, log_x, low[active])
        high[active] = upper = np.where(cdf < level, high[active], log_x)
        step = (level - cdf) / slope.clip(1e-300)
        converged = np.abs(level - cdf) < 1e-8 * min(level, 1 - level)
        use_newton = converged | (np.abs(step) < (upper - lower) / 2)
        root[active] = np.where(use_newton, log_x + step, (lower + upper) / 2).clip(
            lower, upper
        )
        active = active[~converged & (upper - lower > 1e-14)]
    return np.exp(root)


def plan_tail_summation(n_min: int) -> tuple[float, int]:
    """Return the decay threshold and term count for summing a negative-binomial tail directly.

    If the ratio of successive probabilities is below the threshold, subtracting the mass below
    ``n_min`` would lose over four digits of precision, while the tail terms decay by sixteen
    orders of magnitude within the returned number of terms.
    """
    if n_min < 1:
        raise ValueError(f"the smallest count must be at least 1, not {n_min}")
    return (1e-4 ** (1 / (n_min - 1)), 4 * (n_min - 1)) if n_min > 1 else (0.0, 1)


def nb_tail_terms(e, alpha, beta, n_min: int) -> np.ndarray:
    """Return rows of ln P(count >= n_min) and its derivatives u, v, uu, uv, vv.

    There is one column per expected count. ``u`` is ln alpha and ``v`` is ln beta.
    """
    params = np.array(np.broadcast_arrays(alpha, e / (beta + e), np.log1p(e / beta)))
    chunks = np.array_split(params, e.size * n_min // _MAX_TERMS_IN_MEMORY + 1, axis=1)
    return np.hstack([_compute_tail_terms(*chunk, n_min) for chunk in chunks])


def _compute_tail_terms(alpha, success_prob, neg_log_q, n_min: int) -> np.ndarray:
    def compute_pmf_terms(rows, max_count: int):
        """Return ln f, f'/f and f''/f for counts 1 to ``max_count``, differentiating in u."""
        a, k = alpha[rows], np.arange(max_count)[:, None]
        log_f = (
            np.cumsum(np.log(success_prob[rows] * (a + k) / (k + 1)), axis=0)
            - a * neg_log_q[rows]
        )
        d1 = np.cumsum(a / (a + k), axis=0) - a * neg_log_q[rows]
        return log_f, d1, d1 * (d1 + 1) - np.cumsum((a / (a + k)) ** 2, axis=0)

    def sum_pmf_terms(log_f, d1, d2):
        f = np.exp(log_f)
        return np.array([f.sum(axis=0), (f * d1).sum(axis=0), (f * d2).sum(axis=0)])

    head = np.array(compute_pmf_terms(slice(None), n_min))
    x = alpha * neg_log_q
    nonzero_mass = np.array([-np.expm1(-x), x * np.exp(-x), x * (1 - x) * np.exp(-x)])
    mass = nonzero_mass - sum_pmf_terms(*head[:, :-1])
    log_scale = np.zeros_like(x)

    decay_threshold, n_terms = plan_tail_summation(n_min)
    decays_fast = (
        success_prob * np.maximum((alpha + n_min) / (n_min + 1), 1) < decay_threshold
    )
    log_f, d1, d2 = np.array(compute_pmf_terms(decays_fast, n_min - 1 + n_terms))[
        :, n_min - 1 :
    ]
    mass[:, decays_fast], log_scale[decays_fast] = (
        sum_pmf_terms(log_f - log_f[0], d1, d2),
        log_f[0],
    )

    log_g = np.log(mass[0]) + log_scale
    u = mass[1] / mass[0]
    v = -n_min * np.exp(head[0, -1] - log_g)
    vv = v * ((alpha + n_min) * success_prob - n_min - v)
    return np.array([log_g, u, v, mass[2] / mass[0] - u * u, v * (head[1, -1] - u), vv])
