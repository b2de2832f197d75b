"""DuckDB reference queries for :mod:`signalmine.queries.screens`."""

from signalmine.queries.files_sql import DELIVERY_CTES
from signalmine.queries.shared_sql import (
    SCALE_SIGNALS,
    STRATUM_COLUMNS_SQL,
    build_counting_ctes,
    build_population_ctes,
    build_scoring_ctes,
    build_screen_ctes,
    build_query,
)

_TABLES = ("demographics", "drugs", "reactions")
_SELECT_SIGNALS_WITHOUT_RR = "SELECT * EXCLUDE (rr) FROM signals"
_EXPECTED_COUNT_EXPR = "d1_count * d2_count * reac_count / total_count ** 2"


def _clean_column_sql(table: str, column: str) -> str:
    cleaned_expr = (
        f"nullif(trim(regexp_replace(upper({column}), ' +', ' ', 'g'), ' .'), '')"
    )
    return f"(SELECT isr, {cleaned_expr} AS {column} FROM {table})"


def _exclude_last_quarter_sql(table: str) -> str:
    quarters_sql = " UNION ".join(
        f"SELECT file_quarter FROM {name}" for name in _TABLES
    )
    return f"(FROM {table} WHERE file_quarter < (SELECT max(file_quarter) FROM ({quarters_sql})))"


def _build_leave_group_out_ctes() -> str:
    """Build CTEs that rescore each ``asked`` row (d1, d2, reac, grp) without its group's ``members``."""
    remaining_reports_sql = f"""
        SELECT isr, (grp, gender) AS gender, age_bucket, time_bucket
        FROM everyone CROSS JOIN (SELECT DISTINCT grp FROM asked) ANTI JOIN members USING (isr, grp)
        SEMI JOIN (FROM asked JOIN all_cells USING (d1, d2, reac)) USING (grp, {STRATUM_COLUMNS_SQL})"""
    rescore_sql = build_query(
        f"reports AS ({remaining_reports_sql})",
        build_counting_ctes(),
        f"""recounted AS (
            SELECT gender[1] AS grp, d1, d2, reac,
                sum(dr_count)::BIGINT AS actual, sum({_EXPECTED_COUNT_EXPR}) AS expected
            FROM cells GROUP BY ALL)""",
        build_scoring_ctes("recounted"),
        "SELECT recounted.*, eb05 FROM recounted LEFT JOIN scored USING (grp, d1, d2, reac)",
    )
    return f"""everyone AS (FROM reports), all_cells AS (FROM cells), rescored AS (
        SELECT asked.*, coalesce(rest.actual, 0) AS actual_without,
            coalesce(rest.expected, 0) AS expected_without, rest.eb05 AS eb05_without
        FROM asked LEFT JOIN ({rescore_sql}) AS rest USING (grp, d1, d2, reac))"""


SIGNALS = build_query(build_screen_ctes(), "SELECT * FROM signals")

SIGNALS_FROM_FILES = build_query(
    DELIVERY_CTES,
    build_screen_ctes(**{name: f"delivered_{name}" for name in _TABLES}),
    SCALE_SIGNALS,
)

SINGLE_DRUG_SIGNALS = build_query(
    build_screen_ctes(n_drugs=1), "SELECT d1 AS drug, * EXCLUDE (d1, rr) FROM signals"
)

THREE_DRUG_SIGNALS = build_query(
    build_screen_ctes(n_drugs=3), _SELECT_SIGNALS_WITHOUT_RR
)

BANDED_STRATA_SIGNALS = build_query(
    build_screen_ctes(age="age // 10", day="fda_dt[:4]"), _SELECT_SIGNALS_WITHOUT_RR
)

LATEST_SUSPECT_SIGNALS = build_query(
    build_screen_ctes(pick="max", drugs="(FROM drugs WHERE role IN ('PS', 'SS', 'I'))"),
    _SELECT_SIGNALS_WITHOUT_RR,
)

CLEANED_NAME_SIGNALS = build_query(
    build_screen_ctes(
        drugs=_clean_column_sql("drugs", "name"),
        reactions=_clean_column_sql("reactions", "code"),
    ),
    _SELECT_SIGNALS_WITHOUT_RR,
)

SIGNALS_BY_GENDER = build_query(
    build_population_ctes(),
    build_counting_ctes(),
    f"""by_gender AS (
        SELECT gender, d1, d2, reac, sum(dr_count)::BIGINT AS actual, sum({_EXPECTED_COUNT_EXPR}) AS expected
        FROM cells GROUP BY ALL)""",
    build_scoring_ctes("by_gender"),
    """
    SELECT d1, d2, reac,
        coalesce(max(actual) FILTER (gender = 'F'), 0) AS actual_f,
        max(eb05) FILTER (gender = 'F') AS eb05_f,
        coalesce(max(actual) FILTER (gender = 'M'), 0) AS actual_m,
        max(eb05) FILTER (gender = 'M') AS eb05_m
    FROM by_gender LEFT JOIN scored USING (gender, d1, d2, reac, actual)
    GROUP BY ALL HAVING max(eb05) >= 2""",
)

SIGNAL_EMERGENCE = build_query(
    build_population_ctes(),
    build_counting_ctes(),
    f"""running AS (
        SELECT DISTINCT d1, d2, reac, time_bucket[:6] AS month,
            (sum(dr_count) OVER so_far)::BIGINT AS actual, sum({_EXPECTED_COUNT_EXPR}) OVER so_far AS expected
        FROM cells WINDOW so_far AS (PARTITION BY d1, d2, reac ORDER BY time_bucket[:6]))""",
    build_scoring_ctes("running"),
    """
    SELECT d1, d2, reac, min(month) FILTER (eb05 >= 2) AS first_month,
        arg_min(s.actual, month) FILTER (eb05 >= 2) AS actual,
        arg_min(s.eb05, month) FILTER (s.eb05 >= 2) AS eb05,
        arg_max(s.eb05, month) >= 2 AS still_signal
    FROM scored s GROUP BY d1, d2, reac HAVING max(s.eb05) >= 2""",
)

SIGNAL_CASE_LISTING = build_query(
    build_screen_ctes(),
    """
    SELECT d1, d2, reac, isr, eb05, other_drugs, died
    FROM signals JOIN sets USING (d1, d2, reac)
    JOIN (SELECT isr, count(*) - 2 AS other_drugs FROM named GROUP BY isr) USING (isr)
    JOIN (SELECT isr, count(death_dt) > 0 AS died FROM population GROUP BY isr) USING (isr)""",
)

_PREVIOUS_QUARTER_SIGNALS = build_query(
    build_screen_ctes(**{name: _exclude_last_quarter_sql(name) for name in _TABLES}),
    "SELECT * FROM signals",
)

SIGNAL_CHANGES = f"""
    SELECT d1, d2, reac,
        CASE WHEN b.actual IS NULL THEN 'new' WHEN a.actual IS NULL THEN 'dropped' ELSE 'kept' END
            AS status,
        b.actual AS actual_before, b.eb05 AS eb05_before,
        a.actual AS actual_after, a.eb05 AS eb05_after
    FROM ({_PREVIOUS_QUARTER_SIGNALS}) b FULL JOIN ({SIGNALS}) a USING (d1, d2, reac)"""

CALIBRATED_SIGNALS = build_query(
    build_population_ctes(),
    build_counting_ctes(),
    f"""
    seats AS (
        SELECT b, isr, {STRATUM_COLUMNS_SQL},
            row_number() OVER (PARTITION BY b, {STRATUM_COLUMNS_SQL} ORDER BY isr) AS takes,
            row_number() OVER (
                PARTITION BY b, {STRATUM_COLUMNS_SQL} ORDER BY if(b = 0, '', md5(b || '$' || isr)), isr
            ) AS gives
        FROM reports, range(21) AS shuffles(b)),
    swaps AS (
        SELECT b, {STRATUM_COLUMNS_SQL}, taker.isr, donor FROM seats AS taker
        JOIN (SELECT b, {STRATUM_COLUMNS_SQL}, isr AS donor, gives AS takes FROM seats)
        USING (b, {STRATUM_COLUMNS_SQL}, takes)),
    dealt_cells AS (
        SELECT b, {STRATUM_COLUMNS_SQL}, d1, d2, reac, count(*) AS n FROM swaps
        JOIN named AS x(isr, d1) USING (isr) JOIN named AS y(isr, d2) USING (isr)
        JOIN coded AS z(donor, reac) USING (donor) WHERE d1 < d2 GROUP BY ALL),
    dealt_totals AS (
        SELECT b, d1, d2, reac, sum(n)::BIGINT AS actual, sum({_EXPECTED_COUNT_EXPR}) AS expected
        FROM dealt_cells JOIN by_stratum USING ({STRATUM_COLUMNS_SQL}) JOIN by_reac USING ({STRATUM_COLUMNS_SQL}, reac)
        JOIN by_drug AS x({STRATUM_COLUMNS_SQL}, d1, d1_count) USING ({STRATUM_COLUMNS_SQL}, d1)
        JOIN by_drug AS y({STRATUM_COLUMNS_SQL}, d2, d2_count) USING ({STRATUM_COLUMNS_SQL}, d2) GROUP BY ALL)""",
    build_scoring_ctes("dealt_totals"),
    """
    SELECT d1, d2, reac, actual, eb05,
        (SELECT count(*) FROM dealt_totals t WHERE t.b > 0 AND t.actual >= s.actual
            AND t.d1 = s.d1 AND t.d2 = s.d2 AND t.reac = s.reac)::INTEGER AS n_as_frequent,
        (SELECT count(*) FROM signals t WHERE t.b = 0 AND t.eb05 >= floor(s.eb05)) AS n_real,
        (SELECT count(*) FROM signals t WHERE t.b > 0 AND t.eb05 >= floor(s.eb05))
            / 20 AS mean_chance,
        (SELECT 1 + count(DISTINCT b) FROM signals t WHERE t.b > 0 AND t.eb05 >= 0.999999 * s.eb05)
            / 21 AS p_adjusted
    FROM signals s WHERE b = 0""",
)

MASKED_SIGNALS = build_query(
    build_screen_ctes(),
    """rates AS (
        SELECT name, reac, (r - n) / (n_all - a) AS rate
        FROM (SELECT name, reac, count(*) AS n FROM named JOIN coded USING (isr) GROUP BY ALL)
        JOIN (SELECT name, count(*) AS a FROM named GROUP BY ALL) USING (name)
        JOIN (SELECT reac, count(*) AS r FROM coded GROUP BY ALL) USING (reac),
            (SELECT count(DISTINCT isr) AS n_all FROM reports)
        WHERE n * n_all > a * r)""",
    """asked AS (
        SELECT d1, d2, reac, first(name ORDER BY rate, name) AS grp, actual, eb05
        FROM scored JOIN rates USING (reac) WHERE name NOT IN (d1, d2) GROUP BY ALL)""",
    "members AS (SELECT isr, name AS grp FROM named)",
    _build_leave_group_out_ctes(),
    """SELECT * RENAME (grp AS masker), (eb05 < 2 AND eb05_without >= 2) IS TRUE AS is_unmasked
    FROM rescored""",
)

SIGNALS_WITHOUT_SENDERS = build_query(
    build_screen_ctes(),
    "members AS (SELECT DISTINCT isr, mfr_sndr AS grp FROM population WHERE grp IS NOT NULL)",
    """asked AS (
        SELECT d1, d2, reac, grp, count(*) AS n_reports, actual, eb05
        FROM signals JOIN sets USING (d1, d2, reac) JOIN members USING (isr) GROUP BY ALL)""",
    _build_leave_group_out_ctes(),
    "SELECT * RENAME (grp AS sender), (eb05_without >= 2) IS NOT TRUE AS is_lost FROM rescored",
)
