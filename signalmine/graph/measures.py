"""Node measures and k-core filtering for networks too large for a viewer to analyse or load.

The measures can be used to colour and size nodes, and the network can be reduced to its k-core.
Measures are always computed on the full network, before filtering.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalmine.graph.communities import communities
from signalmine.graph.components import connected_components
from signalmine.graph.cores import core_numbers
from signalmine.graph.pagerank import pagerank
from signalmine.operators.ordering import with_row_number
from signalmine.session import run_concurrently


def _compute_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("d1", "d2"))


# Measures not already in the node table, mapped to (algorithm, result column).
_MEASURE_ALGORITHMS = {
    "component": (_compute_components, "component"),
    "community": (communities, "community"),
    "core_number": (core_numbers, "core_number"),
    "pagerank": (pagerank, "score"),
}
MEASURES = ("degree", "strength", "n_signals", *_MEASURE_ALGORITHMS)


def select_k_core_nodes(
    nodes: DataFrame, edges: DataFrame, measures: Sequence[str] = (), min_core: int = 1
) -> DataFrame:
    """Return the ``min_core``-core nodes with their ``measures``, renumbered in the same order.

    The core is the largest subgraph in which every drug has at least ``min_core`` neighbours; it
    may be empty. Each algorithm reads ``edges`` (d1, d2, weight), so materialize it first.
    """
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(f"{sorted(unknown)} are not among the measures {MEASURES}")
    required = {*measures, "core_number"} if min_core > 1 else set(measures)
    jobs = [
        partial(_compute_measure, edges, name)
        for name in _MEASURE_ALGORITHMS
        if name in required
    ]
    for measure_df in run_concurrently(nodes.sparkSession, *jobs):
        nodes = nodes.join(measure_df, "label", "left")
    if min_core > 1:
        nodes = nodes.filter(col("core_number") >= min_core)
    return with_row_number(
        nodes.withColumnRenamed("node_id", "place"), ["place"], "node_id"
    )


def _compute_measure(edges: DataFrame, name: str) -> DataFrame:
    algorithm, column = _MEASURE_ALGORITHMS[name]
    return algorithm(edges).select("node", column).toDF("label", name)
