"""DuckDB reference queries for :mod:`signalmine.queries.squashing`."""

from signalmine.queries.shared_sql import SQUASHING_CTES, build_query

EXPECTED_QUANTILES = build_query(
    SQUASHING_CTES,
    "SELECT actual, unnest(range(11))::INTEGER AS quantile, unnest(cuts) AS cut_point, n_rows"
    " FROM edges",
)

AGE_BINS = build_query(
    """lists AS (
        SELECT age_code, list(edge ORDER BY edge) AS edges
        FROM age_edges WHERE edge IS NOT NULL GROUP BY age_code),
    search(age_code, age, edges, low, high) AS (
        SELECT DISTINCT age_code, age, edges, 0::BIGINT, len(edges) - 1
        FROM demographics JOIN lists USING (age_code) WHERE age IS NOT NULL
        UNION ALL
        SELECT age_code, age, edges,
            CASE WHEN edges[(low + high) // 2 + 1] < age THEN (low + high) // 2 + 1 ELSE low END,
            CASE WHEN edges[(low + high) // 2 + 1] > age THEN (low + high) // 2 - 1 ELSE high END
        FROM search WHERE low <= high AND edges[(low + high) // 2 + 1] <> age),
    ended AS (
        SELECT age_code, age, CASE WHEN low > high THEN low ELSE (low + high) // 2 END AS bin
        FROM search WHERE low > high OR edges[(low + high) // 2 + 1] = age)""",
    """
    SELECT isr, age_code, age, coalesce(bin, 0)::INTEGER AS bin
    FROM demographics LEFT JOIN ended USING (age_code, age) WHERE age IS NOT NULL""",
)

SQUASHED = build_query(SQUASHING_CTES, "SELECT * FROM squashed")

FIT_POINTS = build_query(SQUASHING_CTES, "SELECT * FROM points")
