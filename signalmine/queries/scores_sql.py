"""DuckDB reference queries for :mod:`signalmine.queries.scores`."""

from signalmine.queries.shared_sql import (
    IS_VALID_PRIOR,
    SCALE_SIGNALS,
    SUPPORTED_TRIPLES_CTE,
    digamma,
    gamma_cdf,
    gamma_density,
    log_pmf,
    build_scoring_ctes,
    share,
    build_query,
)

_REGISTRY_CTES = build_scoring_ctes("registry_triples")
_DEFAULT_PRIOR = (
    "(SELECT 0.2 AS alpha1, 0.1 AS beta1, 2.0 AS alpha2, 4.0 AS beta2, 1 / 3 AS p)"
)
_EBGM = f"exp(q * ({digamma('a1')} - ln(b1)) + (1 - q) * ({digamma('a2')} - ln(b2)))"


def _posterior_ctes(priors: str = _DEFAULT_PRIOR) -> str:
    """Build the CTEs for the posterior mixture q * Gamma(a1, b1) + (1 - q) * Gamma(a2, b2)."""
    return f"""
    {SUPPORTED_TRIPLES_CTE},
    posteriors AS (
        SELECT d1, d2, reac, actual::DOUBLE + alpha1 AS a1, expected + beta1 AS b1,
            actual::DOUBLE + alpha2 AS a2, expected + beta2 AS b2,
            {log_pmf("actual", "expected", "alpha1", "beta1")} AS log_f1,
            {log_pmf("actual", "expected", "alpha2", "beta2")} AS log_f2,
            CASE WHEN p IN (0, 1) THEN p ELSE {share("p", "log_f1", "log_f2")} END AS q
        FROM supported, {priors})"""


def _posterior_cdf(x: str) -> str:
    return f"(q * {gamma_cdf('a1', f'b1 * {x}')} + (1 - q) * {gamma_cdf('a2', f'b2 * {x}')})"


def _posterior_density(x: str) -> str:
    density1 = gamma_density("a1", f"b1 * {x}")
    density2 = gamma_density("a2", f"b2 * {x}")
    return f"(q * b1 * {density1} + (1 - q) * b2 * {density2})"


SCORED_TRIPLES = build_query(
    _REGISTRY_CTES, "SELECT * EXCLUDE (scale_bound) FROM scored"
)

RANKED_SIGNALS = build_query(
    _REGISTRY_CTES,
    "SELECT *, row_number() OVER (ORDER BY ebgm DESC, d1, d2, reac) AS signal_rank FROM signals",
)

SCALE_BOUND_SIGNALS = build_query(_REGISTRY_CTES, SCALE_SIGNALS)

TOP_SIGNALS_PER_REACTION = build_query(
    _REGISTRY_CTES,
    """
    SELECT reac,
        (row_number() OVER (PARTITION BY reac ORDER BY ebgm DESC, d1, d2))::INTEGER AS signal_rank,
        d1, d2, actual, ebgm, eb05, count(*) OVER (PARTITION BY reac) AS n_signals
    FROM signals QUALIFY signal_rank <= 10""",
)

MIXTURE_SCORES = build_query(
    _posterior_ctes(),
    f"SELECT d1, d2, reac, log_f1, log_f2, q, {_EBGM} AS ebgm FROM posteriors",
)

POSTERIOR_CURVES = build_query(
    _posterior_ctes(),
    f"""curves AS (
        SELECT d1, d2, reac, ratio, {_posterior_density("ratio")} AS height, {_posterior_cdf("ratio")} AS area
        FROM posteriors, (SELECT unnest([1, 2, 5, 10]) AS ratio))""",
    """
    SELECT d1, d2, reac, ratio, CASE WHEN height < 1e-9 THEN 0 ELSE height END AS density,
        CASE WHEN area < 1e-9 THEN 0 ELSE area END AS cdf
    FROM curves""",
)

THRESHOLD_SWEEP = build_query(
    build_scoring_ctes("registry_triples", min_support=1),
    """grid AS (
        FROM (SELECT unnest([1, 2, 3, 5, 10]) AS min_support),
            (SELECT unnest([1, 2, 5]) AS threshold))""",
    """
    SELECT min_support, threshold, count(actual) AS n_triples,
        count(*) FILTER (eb05 >= threshold) AS n_signals,
        count(DISTINCT (d1, d2)) FILTER (eb05 >= threshold) AS n_pairs,
        coalesce(len(list_distinct(flatten(list([d1, d2]) FILTER (eb05 >= threshold)))), 0)
            AS n_drugs,
        count(*) FILTER (scale_bound BETWEEN threshold AND 10) AS n_scale,
        count(*) FILTER (eb05 >= threshold AND scale_bound BETWEEN threshold AND 10) AS n_both
    FROM grid LEFT JOIN scored ON actual >= min_support GROUP BY ALL""",
)

PRIOR_SENSITIVITY = build_query(
    _posterior_ctes(f"(FROM priors WHERE {IS_VALID_PRIOR})"),
    f"judged AS (SELECT d1, d2, reac, {_EBGM} AS ebgm, {_posterior_cdf('2')} AS below FROM posteriors)",
    """
    SELECT d1, d2, reac, count(*) AS n_priors, count(*) FILTER (below <= 0.05) AS n_flagged,
        min(ebgm) AS min_ebgm, max(ebgm) AS max_ebgm
    FROM judged GROUP BY ALL HAVING n_flagged > 0""",
)

FALSE_DISCOVERY_RANKING = build_query(
    _posterior_ctes(),
    f"nulls_of AS (SELECT d1, d2, reac, greatest({_posterior_cdf('2')}, 1e-9) AS p_null FROM posteriors)",
    "SELECT *, avg(p_null) OVER (ORDER BY p_null) AS fdr FROM nulls_of QUALIFY fdr <= 0.05",
)
