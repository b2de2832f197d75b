"""Shared CTE and expression builders for the DuckDB reference queries.

The SQL is deliberately naive (self-joins, unpartitioned windows and direct series expansions) to
keep it independent of the Spark implementation it validates.
"""

from __future__ import annotations

TEXTBOOK_PRIOR_COMPONENTS = ((0.2, 0.1), (2.0, 4.0))
COHORT_FILTER = "age_code = 'YR' AND gender IN ('M', 'F') AND age BETWEEN 1 AND 100 AND fda_dt >= '2008'"
IS_VALID_PRIOR = (
    "alpha1 > 0 AND beta1 > 0 AND alpha2 > 0 AND beta2 > 0 AND p BETWEEN 0 AND 1"
)
STRATUM_COLUMNS_SQL = "gender, age_bucket, time_bucket"


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {', '.join(ctes)} {final_select}"


def digamma(x: str) -> str:
    """Return SQL for the digamma function, the derivative of lgamma."""
    z = f"({x} + 20.0::DOUBLE)"
    return f"""(ln({z}) - 1 / (2 * {z}) - 1 / (12 * {z} ** 2) + 1 / (120 * {z} ** 4)
        - 1 / (252 * {z} ** 6) - list_sum([1 / ({x} + j::DOUBLE) FOR j IN range(20)]))"""


def gamma_density(shape: str, x: str) -> str:
    """Return SQL for the density of a unit-scale gamma distribution."""
    return f"exp(({shape} - 1) * ln({x}) - ({x}) - lgamma({shape}))"


def gamma_cdf(shape: str, x: str) -> str:
    """Return SQL for the unit-scale gamma CDF, summing the non-negligible power series terms."""
    peak_index = f"greatest({x} - ({shape}), 0)"
    half_width = f"(8 * sqrt({x}) + 30)"
    term_indices = f"range(greatest({peak_index} - {half_width}, 0)::BIGINT, ({peak_index} + {half_width})::BIGINT)"
    return f"least(list_sum([{gamma_density(f'{shape} + i + 1', x)} FOR i IN {term_indices}]), 1)"


def log_pmf(n: str, e: str, alpha: str | float, beta: str | float) -> str:
    """Return SQL for ln P(count = n) under one negative binomial component."""
    return f"""(lgamma({n}::DOUBLE + {alpha}) - lgamma({alpha}) - lgamma({n} + 1)
        - {n} * ln(1 + {beta} / {e}) - {alpha} * ln(1 + {e} / {beta}))"""


def has_fast_tail_decay(
    e: str, alpha: str | float, beta: str | float, n_min: str
) -> str:
    """Return a SQL predicate for whether the PMF becomes negligible before count ``9 * n_min``."""
    decay_ratio = (
        f"{e} / ({e} + {beta}) * greatest(1, ({alpha} + {n_min}) / ({n_min} + 1))"
    )
    return f"({decay_ratio}) ** {n_min} < 0.01"


def tail_mass(e: str, alpha: str | float, beta: str | float, n_min: str = "3") -> str:
    """Return SQL for P(count >= n_min) under one mixture component."""
    pmf = f"exp({log_pmf('k', e, alpha, beta)})"
    x = f"({alpha} * ln(1 + {e} / {beta}))"
    return f"""(CASE WHEN {has_fast_tail_decay(e, alpha, beta, n_min)}
        THEN list_sum([{pmf} FOR k IN range({n_min}, 9 * {n_min})])
        ELSE CASE WHEN {x} < 1 THEN 2 * sinh({x} / 2) * exp(-{x} / 2) ELSE 1 - exp(-{x}) END
            - list_sum([{pmf} FOR k IN range(1, {n_min})]) END)"""


def log_truncated(
    n: str, e: str, alpha: str | float, beta: str | float, n_min: str = "3"
) -> str:
    """Return SQL for ln P(count = n | count >= n_min) under one mixture component."""
    return f"({log_pmf(n, e, alpha, beta)} - ln({tail_mass(e, alpha, beta, n_min)}))"


def log_mixture(p: str, t1: str, t2: str) -> str:
    """Return SQL for ln(p * exp(t1) + (1 - p) * exp(t2))."""
    max_term = f"greatest({t1}, {t2})"
    return f"""(CASE {p} WHEN 1 THEN {t1} WHEN 0 THEN {t2}
        ELSE {max_term} + ln({p} * exp({t1} - {max_term}) + (1 - {p}) * exp({t2} - {max_term})) END)"""


def share(p: str, t1: str, t2: str) -> str:
    """Return SQL for the first component's posterior weight in p * exp(t1) + (1 - p) * exp(t2)."""
    return f"(1 / (1 + (1 - {p}) / ({p}) * exp(least({t2} - {t1}, 700))))"


def try_parse_long(field: str) -> str:
    """Return SQL that parses a quarterly file field as a BIGINT, or null if it is invalid."""
    return rf"TRY_CAST(regexp_extract({field}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT)"


def build_population_ctes(
    demographics: str = "demographics",
    drugs: str = "drugs",
    reactions: str = "reactions",
    pick: str = "min",
    age: str = "age",
    day: str = "fda_dt",
) -> str:
    """Build the CTEs cohort, selected, population, reports, named (drugs) and coded (reactions)."""
    return f"""
    cohort AS (SELECT * FROM {demographics} WHERE {COHORT_FILTER}),
    selected AS (
        SELECT *, {age} AS age_bucket, {day} AS time_bucket FROM cohort
        WHERE isr IN (SELECT {pick}(isr) FROM cohort GROUP BY case_id)),
    population AS (
        SELECT * FROM selected
        WHERE isr IN (SELECT isr FROM {drugs}) AND isr IN (SELECT isr FROM {reactions})),
    reports AS (SELECT DISTINCT isr, {STRATUM_COLUMNS_SQL} FROM population),
    named AS (
        SELECT DISTINCT isr, name FROM {drugs}
        WHERE name IS NOT NULL AND isr IN (SELECT isr FROM reports)),
    coded AS (
        SELECT DISTINCT isr, code AS reac FROM {reactions}
        WHERE code IS NOT NULL AND isr IN (SELECT isr FROM reports))"""


def build_counting_ctes(n_drugs: int = 2) -> str:
    """Build the CTEs for itemsets, marginal counts, per-stratum cells and totals."""
    drug_columns = [f"d{i}" for i in range(1, n_drugs + 1)]
    item_columns_sql = ", ".join([*drug_columns, "reac"])
    drug_joins = " ".join(
        f"JOIN named AS n{d}(isr, {d}) USING (isr)" for d in drug_columns
    )
    order_predicate = " AND ".join(
        ["true", *(f"{a} < {b}" for a, b in zip(drug_columns, drug_columns[1:]))]
    )
    marginal_joins = " ".join(
        f"JOIN by_drug AS m{d}({STRATUM_COLUMNS_SQL}, {d}, {d}_count) USING ({STRATUM_COLUMNS_SQL}, {d})"
        for d in drug_columns
    )
    joint_probability = " * ".join(f"({d}_count / total_count)" for d in drug_columns)
    return f"""
    sets AS (SELECT isr, {item_columns_sql} FROM coded {drug_joins} WHERE {order_predicate}),
    by_stratum AS (SELECT {STRATUM_COLUMNS_SQL}, count(*) AS total_count FROM reports GROUP BY ALL),
    by_drug AS (
        SELECT {STRATUM_COLUMNS_SQL}, name, count(*) AS n FROM reports JOIN named USING (isr) GROUP BY ALL),
    by_reac AS (
        SELECT {STRATUM_COLUMNS_SQL}, reac, count(*) AS reac_count
        FROM reports JOIN coded USING (isr) GROUP BY ALL),
    by_set AS (
        SELECT {STRATUM_COLUMNS_SQL}, {item_columns_sql}, count(*) AS dr_count
        FROM reports JOIN sets USING (isr) GROUP BY ALL),
    cells AS (
        SELECT * FROM by_set JOIN by_stratum USING ({STRATUM_COLUMNS_SQL}) {marginal_joins}
        JOIN by_reac USING ({STRATUM_COLUMNS_SQL}, reac)),
    totals AS (
        SELECT {item_columns_sql}, sum(dr_count)::BIGINT AS actual, sum(reac_count * {joint_probability}) AS expected
        FROM cells GROUP BY ALL)"""


def build_scoring_ctes(totals_table: str, min_support: int = 3) -> str:
    """Build the CTEs scored (with rate and scale bounds under the default prior) and signals."""
    shape = "actual + 6.810308e-07"
    return f"""
    scorable AS (SELECT * FROM {totals_table} WHERE actual >= {min_support} AND expected > 0),
    newton(actual, step, x) AS (
        SELECT DISTINCT actual, 0, actual * (1 - 1 / (9 * actual) - 1.645 / sqrt(9 * actual)) ** 3
        FROM scorable
        UNION ALL
        SELECT actual, step + 1, x - ({gamma_cdf(shape, "x")} - 0.05) / {gamma_density(shape, "x")}
        FROM newton WHERE step < 5),
    unit_gamma AS (SELECT actual, x, exp({digamma(shape)}) AS mean FROM newton WHERE step = 5),
    scored AS (
        SELECT scorable.*, actual / expected AS rr, mean / (expected + 0.2364503) AS ebgm,
            x / (expected + 0.2364503) AS eb05, x * (expected + 0.2364503) AS scale_bound
        FROM scorable JOIN unit_gamma USING (actual)),
    signals AS (SELECT * EXCLUDE (scale_bound) FROM scored WHERE eb05 >= 2)"""


def build_screen_ctes(n_drugs: int = 2, **population_kwargs: str) -> str:
    """Build all CTEs needed to compute signals from the report tables."""
    ctes = (
        build_population_ctes(**population_kwargs),
        build_counting_ctes(n_drugs),
        build_scoring_ctes("totals"),
    )
    return ", ".join(ctes)


SCALE_SIGNALS = """
    SELECT d1, d2, reac, actual, expected, rr, ebgm, scale_bound AS eb05
    FROM scored WHERE scale_bound BETWEEN 2 AND 10"""

SUPPORTED_TRIPLES_CTE = (
    "supported AS (SELECT * FROM registry_triples WHERE actual >= 3 AND expected > 0)"
)

SQUASHING_CTES = f"""
    {SUPPORTED_TRIPLES_CTE},
    sorted AS (
        SELECT actual, list(expected ORDER BY expected) AS vals, count(*) AS n_rows
        FROM supported GROUP BY actual),
    edges AS (
        SELECT actual, n_rows,
            [vals[greatest(1, (i * n_rows + 9) // 10)] FOR i IN range(11)] AS cuts
        FROM sorted),
    binned AS (
        SELECT actual, expected, coalesce(
            [i FOR i IN [5, 2, 8, 0, 3, 6, 9, 1, 4, 7, 10] IF cuts[i + 1] = expected][1],
            len([cut FOR cut IN cuts IF cut < expected]))::INTEGER AS bin
        FROM supported JOIN edges USING (actual)),
    squashed AS (
        SELECT actual, bin, sum(expected) AS expected, count(*) AS weight FROM binned GROUP BY ALL),
    points AS (
        SELECT actual AS n, bin, expected / weight AS e, weight AS w
        FROM squashed WHERE bin >= 1)"""
