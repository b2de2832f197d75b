"""DuckDB reference queries for the final results of :mod:`signalmine.queries.streams`."""

from signalmine.queries.files_sql import CELL_CTES, CELL_AGGREGATES, DELIVERY_CTES
from signalmine.queries.shared_sql import (
    COHORT_FILTER,
    try_parse_long,
    build_scoring_ctes,
    build_screen_ctes,
    build_query,
)

LOADED_FILES = build_query(
    DELIVERY_CTES,
    f"""
    SELECT file_name, count(isr) AS n_accepted, count(*) - count(isr) AS n_rejected,
        count(DISTINCT isr) AS n_reports, max(isr) AS max_isr
    FROM (SELECT file_name, {try_parse_long("f[1]")} AS isr FROM split) GROUP BY file_name""",
)

FIRST_REPORTS = f"""
    SELECT case_id, isr, gender, age AS age_bucket, fda_dt AS time_bucket
    FROM demographics WHERE {COHORT_FILTER} AND isr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY isr, fda_dt, age, gender) = 1"""

DAILY_INTAKE = """
    SELECT received_on, count(DISTINCT isr) AS n_reports,
        count(DISTINCT isr) FILTER (file_quarter > fda_dt[:4] || 'Q' || quarter(received_on))
            AS n_late
    FROM (SELECT *, try_strptime(fda_dt, '%Y%m%d')::DATE AS received_on FROM demographics)
    WHERE isr IS NOT NULL AND regexp_full_match(fda_dt, '[0-9]{8}') AND year(received_on) > 0
    GROUP BY received_on"""

COMPLETE_REPORTS = f"""
    SELECT isr, drug_names, codes, greatest(p.began, d.began, r.began) AS completed_in
    FROM (SELECT isr, min(file_quarter) AS began FROM demographics WHERE {COHORT_FILTER} GROUP BY isr) p
    JOIN (
        SELECT isr, min(file_quarter) AS began, list_sort(list_distinct(list(name))) AS drug_names
        FROM drugs GROUP BY isr) d USING (isr)
    JOIN (
        SELECT isr, min(file_quarter) AS began, list_sort(list_distinct(list(code))) AS codes
        FROM reactions GROUP BY isr) r USING (isr)"""

CELL_TOTALS = build_query(
    CELL_CTES,
    f"""
    SELECT run_name, d1, d2, reac, count(*) AS n_cells, {CELL_AGGREGATES}
    FROM (SELECT DISTINCT * FROM ordered WHERE total_count > 0) GROUP BY ALL""",
)

PAIR_ALERTS = build_query(
    build_scoring_ctes("registry_triples"),
    """
    SELECT d1, d2, count(*) AS n_alerts, max(eb05) AS max_eb05,
        first(reac ORDER BY eb05 DESC, reac) AS top_reac
    FROM signals GROUP BY d1, d2""",
)

CURRENT_SIGNALS = build_query(build_screen_ctes(), "SELECT * EXCLUDE (rr) FROM signals")
