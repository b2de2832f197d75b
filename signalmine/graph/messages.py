"""A materialized graph for iterative message-passing algorithms."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, pmod, struct

from signalmine.functions.arrays import explode_range
from signalmine.operators.skew import (
    skew_lookup_join,
    broadcast_if_small,
    num_salts_for,
)
from signalmine.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Graph:
    """A graph of ``nodes`` (node, degree, strength) and ``arcs`` (node, salt, neighbour, weight).

    Each edge is stored as an arc in both directions. Arcs of high-degree nodes are salted once at
    construction, so iterations do not need to detect hot keys again.
    """

    nodes: DataFrame
    arcs: DataFrame
    n_nodes: int
    total_strength: float

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """Materialize a graph from distinct undirected edges (d1, d2, weight) with no self-loops."""
        directions = [
            struct(col(src).alias("node"), col(dst).alias("neighbour"))
            for src, dst in (("d1", "d2"), ("d2", "d1"))
        ]
        arcs = materialize(edges.select(inline(array(*directions)), "weight"), "arcs")
        nodes, metrics = materialize_with_metrics(
            arcs.groupBy("node").agg(
                count("*").alias("degree"), F.sum("weight").alias("strength")
            ),
            "nodes",
            n_nodes=count("*"),
            total_strength=F.sum("strength"),
        )
        salt = pmod(F.hash("neighbour"), num_salts_for(col("degree"))).alias("salt")
        arcs_with_degree = skew_lookup_join(arcs, nodes, ["node"], load=col("degree"))
        self_loops = nodes.select("node", lit(0), "node", lit(0.0))
        arcs = materialize(
            arcs_with_degree.select("node", salt, "neighbour", "weight").union(
                self_loops
            ),
            "arcs",
        )
        return cls(nodes, arcs, metrics["n_nodes"], metrics["total_strength"] or 0.0)

    def send(self, state: DataFrame, to_self: bool = False) -> DataFrame:
        """Emit each ``state`` row (node, degree, ...) once per ``neighbour``, with the ``weight``.

        With ``to_self``, a node also receives its own row at weight 0, which avoids an extra join.
        """
        salted = state.select("*", self._each_salt)
        return salted.join(self._routes[to_self], ["node", "salt"])

    @cached_property
    def _each_salt(self) -> Column:
        return explode_range(num_salts_for(col("degree"))).alias("salt")

    @cached_property
    def _routes(self) -> dict[bool, DataFrame]:
        # Unlike the state, the arcs never change, so one broadcast is reused across iterations.
        arcs = broadcast_if_small(self.arcs)
        return {True: arcs, False: arcs.filter(col("node") != col("neighbour"))}
