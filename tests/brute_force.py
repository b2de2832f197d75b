"""Scalar pure-Python reference implementation of the model, for testing the vectorised versions."""

import math

from signalmine.prior import Prior, components


def log_pmf(n, e, alpha, beta):
    coefficient = math.lgamma(n + alpha) - math.lgamma(alpha) - math.lgamma(n + 1)
    return coefficient - n * math.log1p(beta / e) - alpha * math.log1p(e / beta)


def log_sum_exp(logs):
    max_log = max(logs)
    return max_log + math.log(math.fsum(math.exp(value - max_log) for value in logs))


def log_tail(e, alpha, beta, n_min):
    p_nonzero = -math.expm1(-alpha * math.log1p(e / beta))
    mass = p_nonzero - math.fsum(
        math.exp(log_pmf(k, e, alpha, beta)) for k in range(1, n_min)
    )
    if mass > 0.01 * p_nonzero:
        return math.log(mass)
    logs = [log_pmf(n_min, e, alpha, beta)]
    while logs[-1] > logs[0] - 40:
        logs.append(log_pmf(n_min + len(logs), e, alpha, beta))
    return log_sum_exp(logs)


def log_truncated(n, e, alpha, beta, n_min):
    return log_pmf(n, e, alpha, beta) - log_tail(e, alpha, beta, n_min)


def weighted(prior: Prior):
    """Return (log weight, alpha, beta) for each component with a positive weight."""
    pairs = zip((prior.p, 1 - prior.p), components(prior))
    return [(math.log(weight), *component) for weight, component in pairs if weight > 0]


def loglik(points, prior: Prior, n_min=None):
    n_min = n_min or min(n for n, _, _ in points)
    return math.fsum(
        w
        * log_sum_exp(
            [lw + log_truncated(n, e, a, b, n_min) for lw, a, b in weighted(prior)]
        )
        for n, e, w in points
    )


def posterior(n, e, prior: Prior):
    """Return (weight, shape, rate) for each posterior component."""
    logs = [lw + log_pmf(n, e, a, b) for lw, a, b in weighted(prior)]
    return [
        (math.exp(value - log_sum_exp(logs)), a + n, b + e)
        for value, (_, a, b) in zip(logs, weighted(prior))
    ]


def gamma_cdf(shape, x):
    peak = max(x - shape, 0)
    half_width = 9 * math.sqrt(x) + 40
    terms = range(int(max(peak - half_width, 0)), int(peak + half_width))
    return math.fsum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def posterior_cdf(ratio, n, e, prior: Prior):
    return sum(
        w * gamma_cdf(shape, rate * ratio) for w, shape, rate in posterior(n, e, prior)
    )


def numerical_derivative(func, x):
    """Approximate the derivative at ``x`` with a fourth-order central difference."""
    h = x * 1e-3
    diff_h = func(x + h) - func(x - h)
    diff_2h = func(x + 2 * h) - func(x - 2 * h)
    return (8 * diff_h - diff_2h) / (12 * h)


def ebgm(n, e, prior: Prior):
    mixture = posterior(n, e, prior)
    return math.exp(
        sum(
            w * (numerical_derivative(math.lgamma, a) - math.log(b))
            for w, a, b in mixture
        )
    )
