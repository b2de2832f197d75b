"""DuckDB reference queries for :mod:`signalmine.queries.reports`."""

from signalmine.queries.shared_sql import (
    COHORT_FILTER,
    STRATUM_COLUMNS_SQL,
    build_population_ctes,
    build_query,
)

COHORT_ROWS = f"SELECT * FROM demographics WHERE {COHORT_FILTER}"

FIRST_REPORT_PER_CASE = (
    f"SELECT case_id, min(isr) AS isr FROM ({COHORT_ROWS}) GROUP BY case_id"
)

REPRESENTATIVE_REPORTS = build_query(
    build_population_ctes(), f"SELECT isr, case_id, {STRATUM_COLUMNS_SQL} FROM selected"
)

_HISTORY_ORDER_BY = "ORDER BY c.isr NULLS FIRST, fda_dt, age, gender"

CASE_HISTORY = f"""
    SELECT case_id, min(isr) AS isr, list(gender {_HISTORY_ORDER_BY}) AS genders,
        list(age {_HISTORY_ORDER_BY}) AS ages, list(fda_dt {_HISTORY_ORDER_BY}) AS dates
    FROM ({COHORT_ROWS}) c GROUP BY case_id"""

COGROUPED_REPORTS = build_query(
    build_population_ctes(),
    f"""d AS (SELECT isr, list(name ORDER BY name NULLS FIRST) AS bag FROM drugs GROUP BY isr),
    r AS (SELECT isr, list(code ORDER BY code NULLS FIRST) AS bag FROM reactions GROUP BY isr),
    s AS (SELECT isr, list_sort(list(concat_ws('$', {STRATUM_COLUMNS_SQL}))) AS bag FROM selected GROUP BY isr)
    """,
    """
    SELECT isr, coalesce(d.bag, []) AS drug_names, coalesce(r.bag, []) AS codes,
        coalesce(s.bag, []) AS strata,
        d.bag IS NOT NULL AND r.bag IS NOT NULL AND s.bag IS NOT NULL AS is_complete
    FROM d FULL JOIN r USING (isr) FULL JOIN s USING (isr) WHERE isr IS NOT NULL""",
)

REPORT_BASKETS = build_query(
    build_population_ctes(),
    """
    SELECT reports.*, coalesce(d.bag, []) AS drug_names, coalesce(r.bag, []) AS codes FROM reports
    LEFT JOIN (SELECT isr, list(name ORDER BY name) AS bag FROM named GROUP BY isr) d USING (isr)
    LEFT JOIN (SELECT isr, list(reac ORDER BY reac) AS bag FROM coded GROUP BY isr) r USING (isr)
    """,
)

DRUG_REACTION_ROWS = build_query(
    build_population_ctes(),
    f"""
    SELECT name AS drug, code AS reac, isr, {STRATUM_COLUMNS_SQL}
    FROM population JOIN drugs USING (isr) JOIN reactions USING (isr)""",
)

DRUG_PAIR_REACTION_ROWS = build_query(
    build_population_ctes(),
    f"""
    SELECT a.name AS d1, b.name AS d2, code AS reac, isr, {STRATUM_COLUMNS_SQL}
    FROM population JOIN named a USING (isr) JOIN named b USING (isr) JOIN reactions USING (isr)
    WHERE a.name < b.name""",
)

THREE_DRUG_COMBINATIONS = build_query(
    "named AS (SELECT DISTINCT isr, name FROM drugs)",
    """
    SELECT isr, row_number() OVER (PARTITION BY isr ORDER BY a.name, b.name, c.name) - 1
        AS subset_no, a.name AS d1, b.name AS d2, c.name AS d3
    FROM named a JOIN named b USING (isr) JOIN named c USING (isr)
    WHERE a.name < b.name AND b.name < c.name""",
)
