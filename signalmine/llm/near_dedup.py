"""Detect near-duplicates using SimHash fingerprints of word shingles and BK-tree search.

Identical fingerprints are deduplicated first. Two fingerprints within the Hamming radius agree on
at least two of ``radius + 2`` bit blocks, so bucketing by every pair of blocks guarantees that they
share a bucket, or *cell*. Each cell is split into shards of bounded size, with one tree per shard,
and each tree is joined to the shards of its cell. The trees are broadcast if their table is below
the session's broadcast threshold, and shuffled otherwise.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from signalmine.graph.components import connected_components, min_reachable_nodes
from signalmine.llm import hamming, tasks
from signalmine.llm.bk_tree import BKTree
from signalmine.llm.tables import ROW_KEY, to_keyed_rows, row_key
from signalmine.operators.skew import (
    skew_lookup_join,
    broadcast_if_small,
    repartition_across_tasks,
)
from signalmine.scratch import materialize, materialize_and_count

# Match the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
_SEED = 42


def shingle_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and repeated shingles count each time.
    A text shorter than ``shingle_words`` words is a single shingle. Null or blank text returns 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        return hamming.majority_bits(np.fromiter(hashes, np.uint64))

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, texts.to_pylist()), pa.int64())

    return tasks.apply_kernel(kernel, "long", tasks.to_utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, component_size) for each row of (doc_id, text).

    Rows are linked if the Hamming distance between their fingerprints is at most ``radius``. Each
    connected component is identified by its smallest ID, or null if all its IDs are null.
    ``shard_size`` sets the size of each BK-tree and does not affect the result.

    Null and blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. Duplicate rows and rows sharing an ID are preserved, and empty input returns an empty
    result. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, shard_size)
    return grouped.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest ID is kept, with nulls last. Ties are broken by a hash of the row.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, shard_size)
    canonical_keys = grouped.filter(struct(*ROW_KEY) == col("keeper")).select(*ROW_KEY)
    # The other columns only break ties between rows with the same ID and text.
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        xxhash64(to_json(col("row").dropFields("text")))
    )
    deduplicated = (
        to_keyed_rows(docs)
        .withColumn("twin", row_number().over(dedup_window))
        .filter("twin = 1")
    )
    return deduplicated.join(canonical_keys, ROW_KEY, "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, shard_size: int
) -> DataFrame:
    """Return enough edges (a, b) to connect all pairs of distinct fingerprints within ``radius``."""
    trees = materialize(
        _build_shard_trees(fingerprints, n_fingerprints, radius, shard_size), "trees"
    )
    # Each shard probes its own tree and those of earlier shards, so each pair is compared once.
    probes = trees.select(
        "cell", col("shard").alias("own"), col("nodes").alias("probes")
    )
    probes = probes.withColumn("shard", explode(sequence(lit(0), "own")))
    shard_pairs = repartition_across_tasks(probes, "cell", "shard").join(
        broadcast_if_small(trees), ["cell", "shard"]
    )

    def search_trees(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            links = [
                _find_spanning_links(
                    _list_to_uint64(probes),
                    BKTree(_list_to_uint64(nodes), _list_to_numpy(edges)),
                    radius,
                )
                for probes, nodes, edges in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(links).view(np.int64)), ["a", "b"])

    return tasks.map_batches(
        shard_pairs.select("probes", "nodes", "edges"), search_trees, "a long, b long"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's key, ID and fingerprint, with its component's ID and size.

    ``keeper`` holds the key of the component's canonical row.
    """
    if shingle_words < 1 or not 0 <= radius <= 62:
        raise ValueError(
            "a shingle needs a word, and the radius must be between 0 and 62"
        )
    fingerprint = shingle_simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(*row_key(), "doc_id", fingerprint), "fingerprints"
    )
    sort_key = struct(isnull("doc_id"), "doc_id", struct(*ROW_KEY).alias("key"))
    distinct_fingerprints, n_distinct = materialize_and_count(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        ),
        "distinct-fingerprints",
    )
    links = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), n_distinct, radius, shard_size
    )
    component_labels = connected_components(materialize(links, "fingerprint-links"))
    component_labels = component_labels.select(
        col("node").alias("fingerprint"), "component"
    )

    members = distinct_fingerprints.join(component_labels, "fingerprint", "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    members = materialize(members, "members")
    components = members.groupBy("component").agg(
        F.min("first")["doc_id"].alias("component_id"),
        F.min("first")["key"].alias("keeper"),
        F.sum("n").alias("component_size"),
    )
    fingerprint_components = skew_lookup_join(
        members.drop("first"), components, ["component"], load=col("component_size")
    )
    return skew_lookup_join(
        doc_fingerprints,
        materialize(fingerprint_components, "components"),
        ["fingerprint"],
        load=col("n"),
    )


def _build_shard_trees(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, shard_size: int
) -> DataFrame:
    """Build one BK-tree per shard and return (cell, shard, nodes, edges).

    Cells average half of ``shard_size``, so only hot cells are split into multiple shards.
    """
    masks = [
        a | b
        for a, b in combinations(
            hamming.split_bit_mask(hamming.ALL_BITS, radius + 2), 2
        )
    ]
    n_cells = max(1, math.ceil(2 * len(masks) * n_fingerprints / shard_size))
    cell_ids = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), lit(n_cells))
        for mask in map(hamming.signed, masks)
    ]
    bucketed = fingerprints.withColumn(
        "cell", explode(array_distinct(array(*cell_ids)))
    )
    hot_cells = materialize(
        bucketed.groupBy("cell").count().filter(col("count") > shard_size), "cells"
    )
    n_shards = ceil(coalesce("count", lit(1)) / shard_size)
    sharded = skew_lookup_join(
        bucketed, hot_cells, ["cell"], "left", load=col("count")
    ).select(
        "cell", pmod(xxhash64("fingerprint"), n_shards).alias("shard"), "fingerprint"
    )
    shards = repartition_across_tasks(sharded, "cell", "shard").groupBy("cell", "shard")

    def build_trees(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            trees = [
                BKTree.build(_list_to_uint64(members)) for members in batch["members"]
            ]
            nodes = pa.array([tree.nodes.view(np.int64) for tree in trees])
            edges = pa.array([tree.edges for tree in trees], pa.list_(pa.int64()))
            columns = {"cell": batch["cell"], "shard": batch["shard"]}
            yield pa.record_batch(columns | {"nodes": nodes, "edges": edges})

    return tasks.map_batches(
        shards.agg(sort_array(collect_list("fingerprint")).alias("members")),
        build_trees,
        "cell long, shard long, nodes array<long>, edges array<long>",
    )


def _find_spanning_links(probes: np.ndarray, tree: BKTree, radius: int) -> np.ndarray:
    """Return a (2, n) array of edges linking each matched fingerprint to its component's root."""
    probe_indices, node_indices = map(np.concatenate, zip(*tree.search(probes, radius)))
    endpoints = np.stack([probes[probe_indices], tree.nodes[node_indices]])
    fingerprints, endpoints = np.unique(
        endpoints[:, endpoints[0] != endpoints[1]].ravel(), return_inverse=True
    )
    roots = fingerprints[
        min_reachable_nodes(len(fingerprints), *np.split(endpoints, 2))
    ]
    return np.stack([fingerprints[fingerprints != roots], roots[fingerprints != roots]])


def _list_to_numpy(list_scalar: pa.ListScalar) -> np.ndarray:
    return list_scalar.values.to_numpy()


def _list_to_uint64(list_scalar: pa.ListScalar) -> np.ndarray:
    return _list_to_numpy(list_scalar).view(np.uint64)
