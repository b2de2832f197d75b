"""What the analyses of :mod:`signalmine.queries.counting` return, in DuckDB's SQL."""

from signalmine.queries.reports_sql import DRUG_PAIR_REACTION_ROWS, DRUG_REACTION_ROWS
from signalmine.queries.shared_sql import (
    STRATUM_COLUMNS_SQL,
    build_counting_ctes,
    build_population_ctes,
    build_query,
)

STRATIFIED_COUNTS = build_query(
    f"singles AS ({DRUG_REACTION_ROWS}), pairs AS ({DRUG_PAIR_REACTION_ROWS})",
    f"""
    SELECT kind, {STRATUM_COLUMNS_SQL}, d1, d2, reac, count(DISTINCT isr) AS n_reports FROM (
        SELECT 'triple' AS kind, isr, {STRATUM_COLUMNS_SQL}, d1, d2, reac FROM pairs
        UNION ALL SELECT 'stratum', isr, {STRATUM_COLUMNS_SQL}, NULL, NULL, NULL FROM singles
        UNION ALL SELECT 'drug', isr, {STRATUM_COLUMNS_SQL}, drug, NULL, NULL FROM singles
        UNION ALL SELECT 'reaction', isr, {STRATUM_COLUMNS_SQL}, NULL, NULL, reac FROM singles
        UNION ALL SELECT 'drug_reaction', isr, {STRATUM_COLUMNS_SQL}, drug, NULL, reac FROM singles)
    GROUP BY ALL""",
)

TOTALS = build_query(
    build_population_ctes(), build_counting_ctes(), "SELECT * FROM totals"
)

CELLS = build_query(
    build_population_ctes(), build_counting_ctes(), "SELECT * FROM cells"
)

ALL_STRATA_BASELINE = build_query(
    build_population_ctes(),
    build_counting_ctes(),
    f"""supported AS MATERIALIZED (SELECT * FROM totals WHERE actual >= 3),
    pair_strata AS MATERIALIZED (
        SELECT {STRATUM_COLUMNS_SQL}, a.name AS d1, b.name AS d2, a.n * b.n / total_count ** 2 AS share
        FROM by_drug a JOIN by_drug b USING ({STRATUM_COLUMNS_SQL}) JOIN by_stratum USING ({STRATUM_COLUMNS_SQL})
        WHERE (a.name, b.name) IN (SELECT (d1, d2) FROM supported)),
    per_drug AS (SELECT name, count(*) AS n FROM named GROUP BY name),
    per_reac AS (SELECT reac, count(*) AS n FROM coded GROUP BY reac),
    everywhere AS (
        SELECT d1, d2, reac, actual, expected, sum(share * reac_count) AS expected_all
        FROM supported JOIN pair_strata USING (d1, d2) JOIN by_reac USING ({STRATUM_COLUMNS_SQL}, reac)
        GROUP BY ALL)""",
    """
    SELECT everywhere.*,
        a.n * b.n * r.n / (SELECT count(DISTINCT isr) ** 2 FROM reports) AS expected_crude
    FROM everywhere JOIN per_reac r USING (reac)
    JOIN per_drug a ON a.name = d1 JOIN per_drug b ON b.name = d2""",
)

_MARGIN_CTES = f"""
    {build_population_ctes()},
    {build_counting_ctes()},
    per_drug AS (SELECT name, count(*) AS n FROM named GROUP BY name),
    per_reac AS (SELECT reac, count(*) AS n FROM coded GROUP BY reac),
    per_single AS (SELECT name, reac, count(*) AS n FROM named JOIN coded USING (isr) GROUP BY ALL),
    per_pair AS (
        SELECT a.name AS d1, b.name AS d2, count(*) AS ab
        FROM named a JOIN named b USING (isr) GROUP BY ALL),
    margins AS (
        SELECT *, (SELECT count(DISTINCT isr) FROM reports) AS total
        FROM (SELECT d1, d2, reac, count(*) AS abc FROM sets GROUP BY ALL HAVING abc >= 3)
        LEFT JOIN per_pair USING (d1, d2)
        LEFT JOIN per_single AS s1(d1, reac, ac) USING (d1, reac)
        LEFT JOIN per_single AS s2(d2, reac, bc) USING (d2, reac)
        LEFT JOIN per_drug AS m1(d1, a) USING (d1) LEFT JOIN per_drug AS m2(d2, b) USING (d2)
        LEFT JOIN per_reac AS m3(reac, c) USING (reac))"""

DISPROPORTIONALITY = build_query(
    _MARGIN_CTES,
    """two_by_two AS (
        SELECT name AS drug, reac, s.n AS n11, d.n - s.n AS n10, r.n - s.n AS n01,
            (SELECT count(DISTINCT isr) FROM reports) - d.n - r.n + s.n AS n00
        FROM per_single s JOIN per_drug d USING (name) JOIN per_reac r USING (reac)
        WHERE s.n >= 3)""",
    """
    SELECT *, n11 / (n11 + n10) * (n01 + n00) / nullif(n01, 0) AS prr,
        n11 * n00 / nullif(n10 * n01, 0) AS ror
    FROM two_by_two""",
)

INTERACTION_EXCESS = build_query(
    _MARGIN_CTES,
    """
    SELECT d1, d2, reac, abc AS n_triple, ab AS n_both, abc / ab AS risk_both,
        (ac - abc) / nullif(a - ab, 0) AS risk_d1, (bc - abc) / nullif(b - ab, 0) AS risk_d2,
        risk_both / nullif(greatest(risk_d1, risk_d2), 0) AS excess_ratio
    FROM margins""",
)

TWO_WAY_BASELINE = build_query(
    _MARGIN_CTES,
    """corrected AS (
        SELECT d1, d2, reac, abc,
            [x + 0.5::DOUBLE FOR x IN
                [abc, a - ab - ac + abc, b - ab - bc + abc, c - ac - bc + abc]] AS odd,
            [x + 0.5::DOUBLE FOR x IN
                [ab - abc, ac - abc, bc - abc, total - a - b - c + ab + ac + bc - abc]] AS even
        FROM margins),
    search AS (
        SELECT *, 0 AS step, (list_min(even) - list_min(odd)) / 2 AS shift,
            (list_min(even) + list_min(odd)) / 4 AS stride
        FROM corrected
        UNION ALL
        SELECT d1, d2, reac, abc, odd, even, step + 1, shift + stride * sign(
            list_product([x - shift FOR x IN even]) - list_product([x + shift FOR x IN odd])),
            stride / 2
        FROM search WHERE step < 60)""",
    """
    SELECT d1, d2, reac, abc AS n_triple, odd[1] + shift AS fitted, odd[1] / fitted AS excess_ratio
    FROM search WHERE step = 60""",
)

FREQUENT_DRUG_SETS = build_query(
    build_population_ctes(),
    """grown(isr, drug_set, n_drugs, last_name) AS (
        SELECT isr, name, 1, name FROM named
        UNION ALL
        SELECT isr, drug_set || '$' || name, n_drugs + 1, name
        FROM grown JOIN named USING (isr) WHERE name > last_name
        QUALIFY count(*) OVER (PARTITION BY drug_set, name)
            >= (SELECT greatest(5, ceil(count(DISTINCT isr) / 2000)) FROM reports))""",
    "SELECT drug_set, n_drugs, count(*) AS n_reports FROM grown WHERE n_drugs > 1 GROUP BY ALL",
)

_ITEM_CTES = """
    named AS (SELECT DISTINCT isr, name FROM drugs WHERE isr IS NOT NULL AND name IS NOT NULL),
    coded AS (SELECT DISTINCT isr, code AS reac FROM reactions WHERE code IS NOT NULL)"""

FREQUENT_TRIPLES = build_query(
    _ITEM_CTES,
    """counts AS (
        SELECT a.name AS d1, b.name AS d2, reac, count(*) AS estimate
        FROM named a JOIN named b USING (isr) JOIN coded USING (isr)
        WHERE a.name < b.name GROUP BY ALL)""",
    """
    SELECT *, (sum(estimate) OVER ())::BIGINT AS total
    FROM counts QUALIFY estimate * 5000 >= total""",
)

# The true values of what the analysis only estimates.
EXACT_DRUG_REACH = build_query(
    _ITEM_CTES,
    """
    SELECT name AS drug, n_rows, n_reports, n_partners, n_reactions
    FROM (SELECT name, count(isr) AS n_rows, count(DISTINCT isr) AS n_reports FROM drugs GROUP BY 1)
    JOIN (
        SELECT a.name, count(DISTINCT b.name) - 1 AS n_partners
        FROM named a JOIN named b USING (isr) GROUP BY 1) USING (name)
    JOIN (
        SELECT name, count(DISTINCT reac) AS n_reactions
        FROM named LEFT JOIN coded USING (isr) GROUP BY 1) USING (name)""",
)

SIMILAR_PROFILES = build_query(
    build_population_ctes(),
    """
    by_drug AS (SELECT name, count(*) AS a FROM named GROUP BY ALL),
    by_reac AS (SELECT reac, count(*) AS r FROM coded GROUP BY ALL),
    by_both AS (
        SELECT name, reac, count(*) * (SELECT count(DISTINCT isr) FROM reports) AS observed
        FROM named JOIN coded USING (isr) GROUP BY name, reac HAVING count(*) >= 3),
    weights AS (
        SELECT name, reac, ln(observed / (a * r)) AS w
        FROM by_both JOIN by_drug USING (name) JOIN by_reac USING (reac) WHERE observed > a * r),
    units AS (SELECT name, reac, w / sqrt(sum(w * w) OVER (PARTITION BY name)) AS w FROM weights),
    cosines AS (
        SELECT x.name AS drug, y.name AS similar_drug, sum(x.w * y.w) AS similarity,
            count(*) AS n_shared
        FROM units x JOIN units y ON x.reac = y.reac AND x.name <> y.name GROUP BY ALL)""",
    """
    SELECT drug, similar_drug, row_number() OVER (
            PARTITION BY drug ORDER BY round(similarity, 9) DESC, similar_drug
        )::INTEGER AS similarity_rank, similarity, n_shared
    FROM cosines QUALIFY similarity_rank <= 10""",
)
