"""Connected components by iterative graph contraction.

At each level, every task merges the nodes connected within its partition, and the edges are
rewritten between the merged nodes. Representatives are picked by hash, which shrinks any graph by a
constant factor per level (Boegeholz, Brand and Todor, 2020), so even a long chain needs only
O(log n) levels. A high-degree node's edges never have to be shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize, materialize_and_count

# Number of Arrow batches a task merges at a time: one million edges by default.
_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for two-column edges; component ID is the smallest node."""
    edges, levels = edges.toDF("a", "b"), []
    for level in count():
        levels.append(materialize(_pick_parents(edges, level), "parents"))
        for endpoint in ("a", "b"):
            parents = levels[-1].withColumnRenamed("node", endpoint)
            edges = skew_lookup_join(edges, parents, [endpoint], load=col("degree"))
            edges = edges.withColumn(endpoint, col("parent")).select("a", "b")
        contracted_edges = edges.filter(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, n_edges = materialize_and_count(contracted_edges.distinct(), "links")
        if not n_edges:
            break

    members = final_parents(levels)
    component_stats = members.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_lookup_join(
        members, component_stats, ["parent"], load=col("size")
    ).drop("parent")


def final_parents(levels: Sequence[DataFrame]) -> DataFrame:
    """Return (node, parent), mapping each first-level node to its root after all contractions."""
    members = levels[-1].select("node", "parent")
    for level in reversed(levels[:-1]):
        with_ancestors = skew_lookup_join(
            level, members.toDF("parent", "ancestor"), ["parent"], "left"
        )
        members = with_ancestors.select(
            "node", coalesce("ancestor", "parent").alias("parent")
        )
    return materialize(members, "members") if len(levels) > 1 else members


def network_components(edges: DataFrame) -> DataFrame:
    """Return (drug, component, n_drugs, n_edges) for distinct edges (d1, d2)."""
    pairs = materialize(edges.select("d1", "d2"), "edges")
    out_degrees = pairs.groupBy(col("d1").alias("node")).count()
    members = materialize(
        connected_components(pairs).join(out_degrees, "node", "left"), "components"
    )
    totals = members.groupBy("component").agg(
        F.count("*").alias("n_drugs"), F.sum("count").alias("n_edges")
    )
    return skew_lookup_join(members, totals, ["component"], load=col("n_drugs")).select(
        col("node").alias("drug"), "component", "n_drugs", "n_edges"
    )


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each zero-indexed node over one task's edges."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _pick_parents(edges: DataFrame, level: int) -> DataFrame:
    """Return (node, parent, degree), picking the lowest-hash connected node found by any task."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        ids = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[ids] = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
        hash_order = np.argsort(hashes)
        root = min_reachable_nodes(
            len(nodes), *np.split(np.argsort(hash_order)[ids], 2)
        )
        return pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "parent": nodes.take(hash_order[root]),
                "hash": hashes[hash_order[root]],
                "degree": np.bincount(ids)[hash_order],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            yield contract_chunk(pa.Table.from_batches(chunk))

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {
                f"hash_{endpoint}": xxhash64(lit(level), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(
            contract_partition,
            f"node {node_type}, parent {node_type}, hash long, degree long",
        )
        .groupBy("node")
        .agg(min_by("parent", "hash").alias("parent"), F.sum("degree").alias("degree"))
    )
