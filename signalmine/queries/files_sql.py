"""DuckDB reference queries for the analyses in :mod:`signalmine.queries.files`."""

from signalmine.queries.shared_sql import try_parse_long, build_query
from signalmine.schemas import SPECS_BY_FILE_PREFIX


def _typed_table_cte(prefix: str) -> str:
    spec = SPECS_BY_FILE_PREFIX[prefix]
    columns = ", ".join(
        (
            f"nullif(f[{position}], '')"
            if dtype == "string"
            else try_parse_long(f"f[{position}]")
        )
        + f' AS "{name}"'
        for position, (name, dtype) in enumerate(spec.types.items(), 1)
    )
    return f"""delivered_{spec.name} AS (
        SELECT * FROM (SELECT {columns} FROM split WHERE starts_with(file_name, '{prefix}'))
        WHERE isr IS NOT NULL)"""


DELIVERY_CTES = rf"""
    split AS (
        SELECT file_name, string_split(regexp_replace(line_text, '\r$', ''), '$') AS f
        FROM delivery_lines WHERE left(file_name, 4) IN ('DEMO', 'DRUG', 'REAC')),
    {", ".join(map(_typed_table_cte, SPECS_BY_FILE_PREFIX))}"""

CELL_CTES = r"""
    split AS (
        SELECT run_name, string_split(regexp_replace(line_text, '^0\t', ''), '$') AS f,
            regexp_replace(f[2], '\.0$', '') AS age
        FROM cell_lines),
    readable AS MATERIALIZED (
        SELECT * FROM split WHERE len(f) = 11 AND NOT list_contains(f, '')
            AND list_bool_and([regexp_full_match(x, '[0-9]{1,9}') FOR x IN [age] || f[7:11]])),
    written AS (
        SELECT run_name, f[1] AS gender, age::BIGINT AS age_bucket, f[3] AS time_bucket,
            f[4] AS d1, f[5] AS d2, f[6] AS reac, f[7]::BIGINT AS dr_count,
            TRY_CAST(f[8] AS BIGINT) AS total_count, f[9]::BIGINT AS d1_count,
            f[10]::BIGINT AS d2_count, f[11]::BIGINT AS reac_count
        FROM readable),
    ordered AS (
        SELECT * FROM written WHERE d1 <= d2
        UNION ALL
        SELECT * REPLACE (w.d2 AS d1, w.d1 AS d2, w.d2_count AS d1_count, w.d1_count AS d2_count)
        FROM written w WHERE w.d1 > w.d2)"""

CELL_AGGREGATES = """sum(dr_count)::BIGINT AS actual,
    sum(d1_count::DOUBLE * d2_count * reac_count / total_count / total_count) AS expected"""

DELIVERED_DEMOGRAPHICS = build_query(
    DELIVERY_CTES, "SELECT * FROM delivered_demographics"
)
DELIVERED_DRUGS = build_query(DELIVERY_CTES, "SELECT * FROM delivered_drugs")
DELIVERED_REACTIONS = build_query(DELIVERY_CTES, "SELECT * FROM delivered_reactions")

LINE_CLASS_COUNTS = build_query(
    DELIVERY_CTES,
    f"""classes AS (
        SELECT file_name,
            CASE left(file_name, 4) WHEN 'DEMO' THEN 23 WHEN 'DRUG' THEN 12 ELSE 2 END AS width,
            CASE WHEN f = [''] THEN 'blank' WHEN f[1] = 'ISR' THEN 'header'
                WHEN {try_parse_long("f[1]")} IS NULL THEN 'bad_isr' WHEN len(f) < width THEN 'short'
                WHEN len([x FOR x IN f[width + 1:] IF x <> '']) > 0 THEN 'long' ELSE 'ok' END AS c
        FROM split)""",
    """
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (c = 'blank') AS n_blank,
        count(*) FILTER (c = 'header') AS n_header, count(*) FILTER (c = 'bad_isr') AS n_bad_isr,
        count(*) FILTER (c = 'short') AS n_short, count(*) FILTER (c = 'long') AS n_long,
        count(*) FILTER (c = 'ok') AS n_ok
    FROM classes GROUP BY file_name""",
)

MERGED_REPORTS = build_query(
    DELIVERY_CTES,
    """every_row AS (
        SELECT 'demographics' AS t, false AS is_new, isr, NULL AS name FROM demographics
        UNION ALL SELECT 'drugs', false, isr, name FROM drugs
        UNION ALL SELECT 'reactions', false, isr, NULL FROM reactions
        UNION ALL SELECT 'demographics', true, isr, NULL FROM delivered_demographics
        UNION ALL SELECT 'drugs', true, isr, name FROM delivered_drugs
        UNION ALL SELECT 'reactions', true, isr, NULL FROM delivered_reactions),
    judged AS (
        SELECT *, is_new = max(is_new) OVER (PARTITION BY t, isr) AS stays FROM every_row)""",
    """
    SELECT isr,
        CASE WHEN min(is_new) THEN 'inserted' WHEN max(is_new) THEN 'replaced' ELSE 'kept' END
            AS status,
        count(*) FILTER (stays AND t = 'demographics') AS n_demographics,
        count(*) FILTER (stays AND t = 'drugs') AS n_drugs,
        count(*) FILTER (stays AND t = 'reactions') AS n_reactions,
        list_sort(list_distinct(list(CASE WHEN stays THEN name END))) AS drug_names
    FROM judged WHERE isr IS NOT NULL GROUP BY isr""",
)

LOADED_CELLS = build_query(CELL_CTES, "SELECT * FROM ordered")

CELL_FILE_TOTALS = build_query(
    CELL_CTES,
    f"""SELECT d1, d2, reac, {CELL_AGGREGATES} FROM written
    WHERE run_name = 'new' AND total_count > 0 GROUP BY ALL""",
)

CELL_DIFFERENCES = build_query(
    CELL_CTES,
    """
    SELECT * EXCLUDE (run_name), count(*) FILTER (run_name = 'new') AS n_new,
        count(*) FILTER (run_name = 'old') AS n_old
    FROM ordered GROUP BY ALL HAVING n_new <> n_old""",
)

RELOADED_TOTALS = "SELECT d1, d2, reac, actual, expected FROM registry_triples"
