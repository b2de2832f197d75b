"""Weighted PageRank of an undirected network."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from signalmine.graph.messages import Graph
from signalmine.scratch import materialize_with_metrics

_STEPS_PER_CHECK = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return PageRank scores (node, score) for edges (d1, d2, weight).

    Iteration stops once every node's relative residual is within ``tolerance``. On an undirected
    graph the iteration matrix has real eigenvalues, so momentum can accelerate convergence. At the
    default damping the error then shrinks by a factor of 0.56 per step instead of 0.85, regardless
    of graph size.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    graph = Graph.from_edges(edges)
    uniform_score = 1 / max(graph.n_nodes, 1)
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    # Allow far more steps than are needed to converge to double precision.
    max_checks = math.ceil(
        math.log(1e-30) / math.log(math.sqrt(momentum - 1)) / _STEPS_PER_CHECK
    )

    score = col("score")
    previous = col("previous")
    state_cols = ("degree", "strength", "score", "previous")
    self_state_aggs = [
        F.max(when(col("node") == col("neighbour"), col(c))).alias(c)
        for c in state_cols
    ]
    contribution_sum = F.sum(score * col("weight") / col("strength"))
    power_step_score = (
        (1 - damping) * uniform_score + damping * contribution_sum
    ).alias("implied")
    state_updates = {
        "previous": score,
        "score": previous + momentum * (col("implied") - previous),
    }
    residual = F.max(
        F.abs(col("implied") - previous) / greatest("implied", lit(1e-300))
    )

    state = graph.nodes.withColumns(
        {"score": lit(uniform_score), "previous": lit(uniform_score)}
    )
    for _ in range(max_checks):
        for _ in range(_STEPS_PER_CHECK):
            aggregated = (
                graph.send(state, to_self=True)
                .groupBy("neighbour")
                .agg(power_step_score, *self_state_aggs)
            )
            state = aggregated.withColumnRenamed("neighbour", "node").withColumns(
                state_updates
            )
        state, metrics = materialize_with_metrics(state, "pagerank", residual=residual)
        if (metrics["residual"] or 0.0) <= tolerance:
            return state.select("node", "score")
    raise ArithmeticError(f"PageRank cannot reach a tolerance of {tolerance}")
