"""Community detection on a weighted graph by greedy modularity optimization.

Modularity is the fraction of edge weight inside communities, minus the fraction expected by chance.
Communities are first merged level by level on a contracted graph until no merge has a positive
gain. A local moving phase then reassigns individual nodes to correct poor early merges. Conflicts
are resolved by hashing, so the result is deterministic and a constant fraction merges per level.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from signalmine.graph.components import final_parents
from signalmine.graph.messages import Graph
from signalmine.operators.reports import union_by_name
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize, materialize_with_metrics


def communities(edges: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return (node, community, size, strength, inside_share) for distinct edges (d1, d2, weight).

    A community is identified by its smallest node. ``inside_share`` is the fraction of the node's
    strength that lies within its community. A node moves only if the gain exceeds ``tolerance``
    times its strength, which makes the threshold independent of graph size.
    """
    graph = Graph.from_edges(edges)
    members = graph.nodes.join(final_parents(_build_merge_levels(graph)), "node")
    members = _run_local_moving(graph, members, tolerance)

    community_stats = members.groupBy("parent").agg(
        F.min("node").alias("community"), F.count("*").alias("size")
    )
    inside_share = least(col("inside") / col("strength"), lit(1.0))
    return skew_lookup_join(
        members, community_stats, ["parent"], load=col("size")
    ).select(
        "node", "community", "size", "strength", inside_share.alias("inside_share")
    )


def _modularity_gain(graph: Graph, strength: Column, other_strength: Column) -> Column:
    """Return the unnormalized modularity gain of merging two groups connected by ``weight``."""
    gain = col("weight") - strength * other_strength / graph.total_strength
    # Cast to single precision so that summation order cannot affect tie-breaking.
    return gain.cast("float").alias("gain")


def _deterministic_random(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) by hashing the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def _build_merge_levels(graph: Graph) -> list[DataFrame]:
    arcs = graph.arcs
    levels = [graph.nodes.withColumn("parent", col("node"))]
    for level in count():
        arcs, metrics = materialize_with_metrics(
            _contract_graph(arcs, levels[-1]),
            "community-arcs",
            gain=F.max(
                _modularity_gain(graph, col("strength"), col("neighbour_strength"))
            ),
        )
        if (metrics["gain"] or 0.0) <= 0:
            return levels[1:] or levels
        levels.append(
            materialize(_choose_parents(graph, arcs, level), "community-parents")
        )


def _contract_graph(arcs: DataFrame, parents: DataFrame) -> DataFrame:
    """Aggregate the arcs between different parents, adding the strength of both endpoints."""
    totals = parents.groupBy("parent").agg(
        F.sum("strength").alias("sum"), F.count("*").alias("size")
    )
    mapping = skew_lookup_join(parents, totals, ["parent"], load=col("size"))
    for endpoint in ("node", "neighbour"):
        parent_lookup = mapping.select(
            col("node").alias(endpoint),
            "parent",
            col("sum").alias(f"{endpoint}_sum"),
            "degree",
        )
        arcs = skew_lookup_join(arcs, parent_lookup, [endpoint], load=col("degree"))
        arcs = arcs.withColumn(endpoint, col("parent")).drop("parent", "degree")
    return (
        arcs.filter(col("node") != col("neighbour"))
        .groupBy("node", "neighbour")
        .agg(
            F.sum("weight").alias("weight"),
            F.max("node_sum").alias("strength"),
            F.max("neighbour_sum").alias("neighbour_strength"),
        )
    )


def _choose_parents(graph: Graph, arcs: DataFrame, level: int) -> DataFrame:
    """Return (node, degree, strength, parent), merging nodes into their highest-gain neighbours.

    The lower-strength node of a pair usually proposes the merge, and the target must be a host.
    A node that receives proposals is a host; if it also makes one, a hash decides its role, which
    prevents merge chains. If a merge would have no gain after all competing proposals were
    accepted, the host accepts only its own best neighbour and a proportional sample of the rest.
    """
    strength = col("strength")
    neighbour_strength = col("neighbour_strength")
    random_value = _deterministic_random(level, "node")
    tie_break = _deterministic_random(
        level, least("node", "neighbour"), greatest("node", "neighbour")
    )
    candidate = struct(
        _modularity_gain(graph, strength, neighbour_strength),
        tie_break,
        "neighbour",
        "weight",
        neighbour_strength,
    )
    is_weaker = struct(
        strength.cast("float").alias("s"), col("node").alias("n")
    ) < struct(neighbour_strength.cast("float").alias("s"), col("neighbour").alias("n"))
    best_candidates = (
        arcs.groupBy("node", "strength")
        .agg(F.count("*").alias("degree"), F.max(candidate).alias("best"))
        .select("node", "strength", "degree", "best.*")
        .withColumn("applies", (col("gain") > 0) & (is_weaker | (random_value < 1 / 8)))
    )
    best_candidates = materialize(best_candidates, "community-choices")
    proposals = best_candidates.filter("applies").select(
        "neighbour", strength.alias("incoming")
    )
    eligible_hosts = best_candidates.filter(
        ~col("applies") | (random_value >= 1 / 2)
    ).select(col("node").alias("neighbour"), col("neighbour").alias("favourite"))
    hosts = (
        union_by_name(proposals, eligible_hosts)
        .groupBy("neighbour")
        .agg(F.sum("incoming").alias("incoming"), F.max("favourite").alias("favourite"))
        .dropna()
    )
    capacity = col("weight") * graph.total_strength / strength - neighbour_strength
    competing_strength = col("incoming") - strength
    is_accepted = (competing_strength < capacity) | (
        2 * _deterministic_random(~level, "node") * competing_strength < capacity
    )
    should_merge = (
        col("applies")
        & isnull("hosts")
        & ((col("favourite") == col("node")) | is_accepted)
    )
    parent = when(should_merge, col("neighbour")).otherwise(col("node"))
    host_flags = hosts.select(col("neighbour").alias("node"), lit(True).alias("hosts"))
    candidates_with_hosts = skew_lookup_join(
        best_candidates, hosts, ["neighbour"], "left"
    ).join(host_flags, "node", "left")
    return candidates_with_hosts.select(
        "node", "degree", "strength", parent.alias("parent")
    )


def _run_local_moving(graph: Graph, members: DataFrame, tolerance: float) -> DataFrame:
    """Reassign nodes until convergence, and add each node's weight ``inside`` its community.

    Simultaneous moves can cancel out, so an iteration is accepted only if it increases modularity.
    Otherwise it is retried on a smaller sample, down to a single node, whose move always improves.
    """
    has_better_community = col("best.gain") - col("staying") > tolerance * col(
        "strength"
    )
    best_state = None
    best_metrics = None
    sample_fraction = 1.0
    for iteration in count():
        scored_moves, metrics = materialize_with_metrics(
            _score_candidate_moves(graph, members),
            "communities",
            score=F.sum("staying"),
            n=count_if(has_better_community),
        )
        if best_metrics is None or metrics["score"] > best_metrics["score"]:
            best_state, best_metrics = scored_moves, metrics
        elif sample_fraction * best_metrics["n"] <= 1:
            return best_state
        else:
            sample_fraction /= 2
        if not best_metrics["n"]:
            return best_state
        random_value = _deterministic_random(iteration, "node")
        min_random_value = (
            best_state.filter(has_better_community).agg(F.min(random_value)).scalar()
        )
        should_move = has_better_community & (
            random_value
            <= (
                sample_fraction
                if sample_fraction * best_metrics["n"] > 1
                else min_random_value
            )
        )
        parent = (
            when(should_move, col("best.parent"))
            .otherwise(col("parent"))
            .alias("parent")
        )
        members = best_state.select("node", "degree", "strength", parent)


def _score_candidate_moves(graph: Graph, members: DataFrame) -> DataFrame:
    """Add each node's weight ``inside``, its gain from ``staying``, and its ``best`` community.

    The ``staying`` gains sum to the modularity, up to a constant scale factor and offset.
    """
    totals = members.groupBy("parent").agg(
        F.sum("strength").alias("sum"), F.count("*").alias("size")
    )
    community_weights = graph.send(members, to_self=True).groupBy(
        col("neighbour").alias("node"), "parent"
    )
    community_weights = community_weights.agg(F.sum("weight").alias("weight"))
    candidates = skew_lookup_join(
        community_weights, totals, ["parent"], load=col("size")
    )
    candidates = skew_lookup_join(
        candidates,
        members.withColumnRenamed("parent", "current"),
        ["node"],
        load=col("degree"),
    )
    strength = col("strength")
    is_current = col("parent") == col("current")
    gain = _modularity_gain(
        graph, strength, col("sum") - when(is_current, strength).otherwise(0.0)
    )
    return candidates.groupBy(
        "node", "degree", "strength", col("current").alias("parent")
    ).agg(
        F.max(when(is_current, col("weight"))).alias("inside"),
        F.max(when(is_current, gain)).alias("staying"),
        F.max(struct(gain, "parent")).alias("best"),
    )
