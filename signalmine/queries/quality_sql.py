"""DuckDB reference queries for the analyses in :mod:`signalmine.queries.quality`."""

from signalmine.queries.reports_sql import REPORT_BASKETS
from signalmine.queries.shared_sql import (
    STRATUM_COLUMNS_SQL,
    build_population_ctes,
    build_query,
)

_TABLES = ("demographics", "drugs", "reactions")


def _isr_missing_from(table: str) -> str:
    return f"(isr IS NOT NULL AND isr NOT IN (SELECT isr FROM {table} WHERE isr IS NOT NULL))"


def _table_audit_sql(table: str) -> str:
    orphan_counts = (
        f"count(*) FILTER ({_isr_missing_from(name)}) AS n_no_{name}"
        for name in _TABLES
    )
    return f"""
    SELECT '{table}' AS table_name, file_quarter, count(*) AS n_rows,
        count(*) - count(isr) AS n_null_isr, count(*) - count(DISTINCT whole) AS n_repeats,
        {", ".join(orphan_counts)}, count(*) FILTER (began < file_quarter) AS n_split
    FROM (SELECT isr, file_quarter, t AS whole FROM {table} t) LEFT JOIN beginnings USING (isr)
    GROUP BY file_quarter"""


COHORT_ATTRITION = build_query(
    build_population_ctes(),
    f"""outcomes AS (
        SELECT file_quarter, isr, CASE
            WHEN age_code IS DISTINCT FROM 'YR' THEN 'age_unit'
            WHEN (gender IN ('M', 'F')) IS NOT TRUE THEN 'gender'
            WHEN (fda_dt >= '2008') IS NOT TRUE THEN 'date'
            WHEN (age BETWEEN 1 AND 100) IS NOT TRUE THEN 'age'
            WHEN isr IS NULL THEN 'no_isr'
            WHEN {_isr_missing_from("selected")} THEN 'follow_up'
            WHEN {_isr_missing_from("drugs")} THEN 'no_drugs'
            WHEN {_isr_missing_from("reactions")} THEN 'no_reactions' ELSE 'kept' END AS outcome
        FROM demographics)""",
    """
    SELECT file_quarter, outcome, count(*) AS n_rows, count(DISTINCT isr) AS n_reports
    FROM outcomes GROUP BY ALL""",
)

REPORT_LINK_AUDIT = build_query(
    f"""beginnings AS (
        SELECT isr, min(file_quarter) AS began
        FROM ({" UNION ".join(f"SELECT isr, file_quarter FROM {name}" for name in _TABLES)})
        GROUP BY isr)""",
    " UNION ALL ".join(map(_table_audit_sql, _TABLES)),
)

STRATUM_SIZE_PROFILE = build_query(
    f"""sized AS (
        SELECT ({STRATUM_COLUMNS_SQL}) AS stratum, count(*) OVER (PARTITION BY {STRATUM_COLUMNS_SQL}) AS stratum_size,
            len(drug_names) * (len(drug_names) - 1) // 2 * len(codes) AS triples
        FROM ({REPORT_BASKETS}))""",
    """
    SELECT stratum_size, count(DISTINCT stratum) AS n_strata, sum(triples)::BIGINT AS n_triples,
        max(triples) AS max_triples
    FROM sized GROUP BY stratum_size""",
)

DUPLICATE_CASE_GROUPS = f"""
    SELECT isr, {STRATUM_COLUMNS_SQL}, min(isr) OVER same AS first_isr, count(*) OVER same AS group_size
    FROM ({REPORT_BASKETS}) WHERE len(drug_names) > 0 AND len(codes) > 0
    WINDOW same AS (PARTITION BY {STRATUM_COLUMNS_SQL}, drug_names, codes) QUALIFY group_size > 1"""

LINKED_CASES = build_query(
    """cases AS (SELECT * FROM demographics WHERE case_id IS NOT NULL),
    links AS (
        SELECT a.case_id, b.case_id AS other FROM cases a JOIN cases b USING (isr)
        UNION SELECT a.case_id, b.case_id FROM cases a JOIN cases b USING (mfr_sndr, mfr_num)),
    reach(case_id, origin) AS (
        SELECT DISTINCT case_id, case_id FROM cases
        UNION SELECT other, origin FROM reach JOIN links USING (case_id) WHERE origin < other)""",
    """
    SELECT case_id, min(origin) AS patient_id, count(*) OVER (PARTITION BY min(origin)) AS n_cases
    FROM reach GROUP BY case_id""",
)

DRUG_NAME_CORRECTIONS = build_query(
    """names AS (
        SELECT name, count(DISTINCT isr) AS n FROM drugs
        WHERE isr IS NOT NULL AND name IS NOT NULL GROUP BY name),
    cuts AS (
        SELECT name, n, left(name, cut - 1) AS head, substr(name, cut + 1) AS tail
        FROM (SELECT *, unnest(range(1, length(name) + 1)) AS cut FROM names)),
    near AS (
        SELECT a.name, a.n, b.name AS other, b.n AS m FROM cuts a JOIN cuts b USING (head, tail)
        UNION SELECT a.name, a.n, b.name, b.n FROM cuts a JOIN names b ON head || tail = b.name
        UNION SELECT a.name, a.n, b.name, b.n FROM names a JOIN cuts b ON head || tail = a.name)""",
    """
    SELECT name, n AS n_reports, other AS suggestion, m AS suggestion_reports FROM near
    WHERE m >= 10 * n QUALIFY row_number() OVER (PARTITION BY name ORDER BY m DESC, other) = 1""",
)
