"""Distributed k-core decomposition.

Each node keeps an upper bound, initialized to its degree, and lowers it to the largest ``k`` such
that ``k`` of its neighbours have a bound of at least ``k``. The bounds converge to the core numbers
(Montresor, De Pellegrini and Miorandi, 2013).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, least

from signalmine.graph.components import connected_components
from signalmine.graph.messages import Graph
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize, materialize_with_metrics

_STEPS_PER_CHECK = 4
_CHECKS_BEFORE_SHORTCUT = 4


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return (node, degree, core_number) for distinct edges (d1, d2, weight), ignoring weights."""
    graph = Graph.from_edges(edges)
    state = graph.nodes.select("node", "degree", col("degree").alias("bound"))
    # Each bound is sent once per neighbour, so this is zero only if the last step lowered none.
    total_decrease = F.sum(col("heard") - col("degree") * col("bound"))
    for n_checks in count(1):
        for _ in range(_STEPS_PER_CHECK):
            state = _decrease_core_bounds(graph, state)
        state, metrics = materialize_with_metrics(
            state, "cores", lowered=total_decrease
        )
        if not metrics["lowered"]:
            break
        if n_checks >= _CHECKS_BEFORE_SHORTCUT:
            state = _collapse_chains(graph, state.drop("heard"))
    return state.select("node", "degree", col("bound").cast("int").alias("core_number"))


def _decrease_core_bounds(graph: Graph, state: DataFrame) -> DataFrame:
    # Pre-aggregate so a node's window has one row per distinct bound, not one per neighbour.
    bound_counts = (
        graph.send(state).groupBy(col("neighbour").alias("node"), "bound").count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("bound"))
    )
    return (
        bound_counts.withColumn("supported", least("bound", cumulative_count))
        .groupBy("node")
        .agg(
            F.sum("count").alias("degree"),
            F.max("supported").alias("bound"),
            F.sum(col("count") * col("bound")).alias("heard"),
        )
    )


def _collapse_chains(graph: Graph, state: DataFrame) -> DataFrame:
    """Batch bound decrements that would otherwise propagate one node per step, as on a long path.

    A node's slack is the number of neighbours whose bound is at least its own, minus its bound.
    Without slack, its bound drops as soon as that of a neighbour with the same bound does. A whole
    connected component of such nodes is therefore decremented if any of them has negative slack.
    """
    receivers = state.toDF("neighbour", "own_degree", "own_bound")
    messages = skew_lookup_join(
        graph.send(state), receivers, ["neighbour"], load=col("own_degree")
    )
    slack = count_if(col("bound") >= col("own_bound")) - F.max("own_bound")
    slack_by_node = messages.groupBy(col("neighbour").alias("node")).agg(
        slack.alias("spare")
    )
    tight_nodes = materialize(
        slack_by_node.filter(col("spare") <= 0).join(state, "node"), "tight-nodes"
    )

    tight_neighbours = tight_nodes.select(
        col("node").alias("neighbour"), "bound", "degree"
    )
    tight_edges = skew_lookup_join(
        graph.send(tight_nodes),
        tight_neighbours,
        ["neighbour", "bound"],
        "left_semi",
        load=col("degree"),
    )
    components = connected_components(
        materialize(tight_edges.select("node", "neighbour"), "tight-links")
    )
    components_to_decrement = components.join(
        tight_nodes.filter(col("spare") < 0), "node"
    ).select("component", "size")
    nodes_to_decrement = skew_lookup_join(
        components,
        components_to_decrement.distinct(),
        ["component"],
        "left_semi",
        load=col("size"),
    )
    bound = col("bound") - col("component").isNotNull().cast("int")
    updated_state = state.join(nodes_to_decrement, "node", "left").select(
        "node", "degree", bound.alias("bound")
    )
    return materialize(updated_state, "cores")
