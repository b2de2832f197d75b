"""DuckDB reference queries for the analyses in :mod:`signalmine.queries.priors`."""

from signalmine.queries.shared_sql import (
    IS_VALID_PRIOR,
    SQUASHING_CTES,
    SUPPORTED_TRIPLES_CTE,
    TEXTBOOK_PRIOR_COMPONENTS,
    digamma,
    has_fast_tail_decay,
    log_mixture,
    log_pmf,
    log_truncated,
    share,
    build_query,
    tail_mass,
)

_ONE_THIRD = "(1 / 3)"
_DEFAULT_COMPONENTS_CTE = """components AS (
    SELECT supported.*, component, alpha::DOUBLE AS alpha, beta::DOUBLE AS beta, 3 AS n_min
    FROM supported, (VALUES (1, 0.2, 0.1), (2, 2.0, 4.0)) c(component, alpha, beta))"""


def _log_pmf_derivatives(k: str) -> dict[str, str]:
    """Return SQL for the alpha and beta derivatives of ln f(k) on a row of the ``components`` CTE."""
    return {
        "alpha": f"({digamma(f'alpha + {k}')} - {digamma('alpha')} - ln(1 + expected / beta))",
        "beta": f"((alpha * expected / beta - {k}) / (beta + expected))",
    }


def _tail_derivative(parameter: str) -> str:
    log_pmf_derivative = {
        "alpha": "(coalesce(list_sum([1 / (alpha + i) FOR i IN range(k)]), 0)"
        " - ln(1 + expected / beta))",
        "beta": _log_pmf_derivatives("k")["beta"],
    }[parameter]
    term = f"exp({log_pmf('k', 'expected', 'alpha', 'beta')}) * {log_pmf_derivative}"
    return f"""CASE WHEN {has_fast_tail_decay("expected", "alpha", "beta", "n_min")}
        THEN list_sum([{term} FOR k IN range(n_min, 9 * n_min)])
        ELSE -list_sum([{term} FOR k IN range(n_min)]) END"""


def _default_prior_terms(n: str, e: str, n_min: str = "3") -> str:
    term1, term2 = (
        log_truncated(n, e, *component, n_min)
        for component in TEXTBOOK_PRIOR_COMPONENTS
    )
    return f"{term1} AS t1, {term2} AS t2"


_DERIVATIVE_CTES = f"""
    tails AS (SELECT *, {tail_mass("expected", "alpha", "beta", "n_min")} AS g FROM components),
    derivatives AS (
        SELECT *, {log_pmf("actual", "expected", "alpha", "beta")} - ln(g) AS log_truncated,
            {_log_pmf_derivatives("actual")["alpha"]} AS dlogf_alpha, {_log_pmf_derivatives("actual")["beta"]} AS dlogf_beta,
            {_tail_derivative("alpha")} / g AS dlogg_alpha, {_tail_derivative("beta")} / g AS dlogg_beta
        FROM tails)"""

TRUNCATED_PROBABILITIES = build_query(
    SUPPORTED_TRIPLES_CTE,
    _DEFAULT_COMPONENTS_CTE,
    _DERIVATIVE_CTES,
    "SELECT d1, d2, reac, component, g AS tail_mass, log_truncated FROM derivatives",
)

PROBABILITY_GRADIENTS = build_query(
    SUPPORTED_TRIPLES_CTE,
    _DEFAULT_COMPONENTS_CTE,
    _DERIVATIVE_CTES,
    "SELECT d1, d2, reac, component, "
    + ", ".join(
        f"CASE WHEN abs({name}) < 1e-9 THEN 0 ELSE {name} END AS {name}"
        for name in ("dlogf_alpha", "dlogf_beta", "dlogg_alpha", "dlogg_beta")
    )
    + " FROM derivatives",
)

PRIOR_LOG_LIKELIHOODS = build_query(
    SQUASHING_CTES,
    f"""candidates AS MATERIALIZED (FROM priors WHERE {IS_VALID_PRIOR}),
    terms AS (
        SELECT prior_id, p, w, {log_truncated("n", "e", "alpha1", "beta1", "n_min")} AS t1,
            {log_truncated("n", "e", "alpha2", "beta2", "n_min")} AS t2
        FROM (SELECT *, min(n) OVER () AS n_min FROM points), candidates),
    sums AS (
        SELECT prior_id, sum(w * {log_mixture("p", "t1", "t2")}) AS loglik
        FROM terms GROUP BY ALL)""",
    f"""
    SELECT prior_id, coalesce({IS_VALID_PRIOR}, false) AS is_valid, loglik
    FROM priors LEFT JOIN sums USING (prior_id)""",
)

RESPONSIBILITIES = build_query(
    SQUASHING_CTES,
    f"""terms AS (
        SELECT *, {log_pmf("n", "e", *TEXTBOOK_PRIOR_COMPONENTS[0])} AS f1, {log_pmf("n", "e", *TEXTBOOK_PRIOR_COMPONENTS[1])} AS f2,
            {_default_prior_terms("n", "e", "n_min")}
        FROM (SELECT *, min(n) OVER () AS n_min FROM points))""",
    f"""
    SELECT n, bin, e, w, {share(_ONE_THIRD, "f1", "f2")} AS r1,
        {share(_ONE_THIRD, "t1", "t2")} AS r1_truncated
    FROM terms""",
)

LIKELIHOOD_SCORES = build_query(
    SUPPORTED_TRIPLES_CTE,
    f"""mixtures AS (FROM priors WHERE {IS_VALID_PRIOR} AND p > 0 AND p < 1),
    components AS MATERIALIZED (
        FROM (SELECT *, min(actual) OVER () AS n_min FROM supported), (
            SELECT prior_id, 1 AS component, alpha1 AS alpha, beta1 AS beta, p FROM mixtures
            UNION ALL SELECT prior_id, 2, alpha2, beta2, 1 - p FROM mixtures))""",
    _DERIVATIVE_CTES,
    f"""shares AS (
        SELECT own.*, {share("own.p", "own.log_truncated", "other.log_truncated")} AS r
        FROM derivatives own JOIN derivatives other USING (prior_id, d1, d2, reac)
        WHERE own.component <> other.component)""",
    """
    SELECT prior_id, component, sum(r * (dlogf_alpha - dlogg_alpha)) AS d_alpha,
        sum(r * (dlogf_beta - dlogg_beta)) AS d_beta, avg(r) AS membership
    FROM shares GROUP BY ALL""",
)

SQUASH_FIDELITY = build_query(
    SQUASHING_CTES,
    f"""by_row AS (
        SELECT actual, count(*) AS n_rows, sum({log_mixture(_ONE_THIRD, "t1", "t2")}) AS loglik_rows
        FROM (SELECT actual, {_default_prior_terms("actual", "expected")} FROM supported) GROUP BY ALL),
    by_bin AS (
        SELECT actual, count(*) AS n_bins,
            sum(weight * {log_mixture(_ONE_THIRD, "t1", "t2")}) AS loglik_squashed
        FROM (SELECT *, {_default_prior_terms("actual", "(expected / weight)")} FROM squashed)
        GROUP BY ALL)""",
    """
    SELECT actual, n_rows, n_bins, loglik_rows, loglik_squashed
    FROM by_row JOIN by_bin USING (actual)""",
)

GOODNESS_OF_FIT = build_query(
    SUPPORTED_TRIPLES_CTE,
    f"""classes AS (SELECT unnest(range(3, 21))::INTEGER AS c),
    predictions AS (
        SELECT c, sum(exp(t1) / 3 + 2 * exp(t2) / 3) AS predicted
        FROM (SELECT c, {_default_prior_terms("c", "expected")} FROM supported, classes WHERE c < 20)
        GROUP BY c)""",
    """
    SELECT c AS k, (SELECT count(*) FROM supported WHERE least(actual, 20) = c) AS observed,
        coalesce(predicted, (SELECT count(*) FROM supported) - sum(predicted) OVER (), 0)
            AS predicted
    FROM classes LEFT JOIN predictions USING (c)""",
)
