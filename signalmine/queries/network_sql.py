"""DuckDB reference queries for the analyses in :mod:`signalmine.queries.network`."""

from signalmine.queries.network import EDGES_PER_VOLUME
from signalmine.queries.shared_sql import build_scoring_ctes, build_query

_NETWORK_CTES = f"""
    {build_scoring_ctes("registry_triples")},
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY ebgm DESC, d1, d2, reac) AS place
        FROM signals WHERE d1 NOT LIKE '%/%' AND d2 NOT LIKE '%/%'),
    edges AS MATERIALIZED (
        SELECT d1, d2, max(eb05) AS weight, list(reac ORDER BY place) AS reacs, min(place) AS debut
        FROM ranked GROUP BY d1, d2),
    arcs AS MATERIALIZED (
        SELECT d1 AS drug, d2 AS other, weight, reacs, 2 * debut AS debut FROM edges
        UNION ALL SELECT d2, d1, weight, reacs, 2 * debut + 1 FROM edges),
    nodes AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY min(debut)) - 1 AS node_id, drug, count(*) AS degree,
            sum(weight) AS strength, sum(len(reacs))::BIGINT AS n_signals
        FROM arcs GROUP BY drug)"""

_REACHABILITY_CTES = """
    reach(drug, origin) AS (
        SELECT drug, drug FROM nodes
        UNION SELECT other, origin FROM reach JOIN arcs USING (drug) WHERE origin < other),
    members AS (SELECT drug, min(origin) AS component FROM reach GROUP BY drug)"""

_PAGERANK_CTES = """
    walk(step, drug, score, n_drugs) AS (
        SELECT 0, drug, 1 / count(*) OVER (), count(*) OVER () FROM nodes
        UNION ALL
        SELECT step + 1, other, 0.15 / n_drugs + 0.85 * sum(score * weight / strength), n_drugs
        FROM walk JOIN nodes USING (drug) JOIN arcs USING (drug) WHERE step < 160
        GROUP BY step, other, n_drugs)"""

# K-core decomposition by peeling: each iteration drops the arcs of every drug whose degree is
# at most the largest minimum degree seen so far.
_K_CORE_CTES = """
    peeled(drug, other, depth, falls) AS (
        SELECT drug, other, 0::BIGINT, false FROM arcs
        UNION ALL
        SELECT drug, other, deepest, least(here, there) <= deepest FROM (
            SELECT *, greatest(depth, min(here) OVER ()) AS deepest FROM (
                SELECT *, count(*) OVER (PARTITION BY drug) AS here,
                    count(*) OVER (PARTITION BY other) AS there
                FROM peeled WHERE NOT falls))),
    cores AS (SELECT drug, max(depth)::INTEGER AS core_number FROM peeled GROUP BY drug)"""

EDGES = build_query(
    _NETWORK_CTES,
    "SELECT d1, d2, weight, array_to_string(reacs, '$') AS reactions FROM edges",
)

NODES = build_query(
    _NETWORK_CTES,
    "SELECT node_id, drug AS label, degree, strength, n_signals FROM nodes",
)

DOCUMENT_EDGES = build_query(
    _NETWORK_CTES,
    """
    SELECT d1, d2, row_number() OVER (ORDER BY a.node_id, b.node_id) - 1 AS edge_id,
        a.node_id AS source, b.node_id AS target, round(weight, 2) AS weight,
        array_to_string(reacs, '$') AS reactions
    FROM edges JOIN nodes a ON a.drug = d1 JOIN nodes b ON b.drug = d2""",
)

EDGES_BY_VOLUME = (
    f"SELECT *, edge_id // {EDGES_PER_VOLUME} AS volume FROM ({DOCUMENT_EDGES})"
)

TRIANGLES = build_query(
    _NETWORK_CTES,
    """
    SELECT ab.d1 AS drug_a, ab.d2 AS drug_b, bc.d2 AS drug_c,
        least(ab.weight, bc.weight, ac.weight) AS min_weight,
        len(list_intersect(list_intersect(ab.reacs, bc.reacs), ac.reacs)) AS n_shared
    FROM edges ab JOIN edges bc ON bc.d1 = ab.d2
    JOIN edges ac ON ac.d1 = ab.d1 AND ac.d2 = bc.d2""",
)

COMPONENTS = build_query(
    _NETWORK_CTES,
    _REACHABILITY_CTES,
    """
    SELECT drug, component, count(*) OVER whole AS n_drugs,
        (sum(degree) OVER whole // 2)::BIGINT AS n_edges
    FROM members JOIN nodes USING (drug) WINDOW whole AS (PARTITION BY component)""",
)

PAGERANK = build_query(
    _NETWORK_CTES,
    _PAGERANK_CTES,
    "SELECT drug, score FROM walk WHERE step = 160",
)

CORE_NUMBERS = build_query(
    _NETWORK_CTES,
    _K_CORE_CTES,
    "SELECT drug, degree, core_number FROM cores JOIN nodes USING (drug)",
)

MEASURED_NODES = build_query(
    _NETWORK_CTES,
    _REACHABILITY_CTES,
    _PAGERANK_CTES,
    _K_CORE_CTES,
    """
    SELECT node_id, drug AS label, degree, strength, n_signals, component, core_number,
        score AS pagerank
    FROM nodes JOIN members USING (drug) JOIN cores USING (drug) JOIN walk USING (drug)
    WHERE step = 160""",
)

CORE_DOCUMENT_EDGES = build_query(
    _NETWORK_CTES,
    _K_CORE_CTES,
    """shown AS (
        SELECT row_number() OVER (ORDER BY node_id) - 1 AS id, drug
        FROM nodes JOIN cores USING (drug) WHERE core_number >= 2)""",
    """
    SELECT d1, d2, row_number() OVER (ORDER BY a.id, b.id) - 1 AS edge_id, a.id AS source,
        b.id AS target, round(weight, 2) AS weight, array_to_string(reacs, '$') AS reactions
    FROM edges JOIN shown a ON a.drug = d1 JOIN shown b ON b.drug = d2""",
)
