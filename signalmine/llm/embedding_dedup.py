"""Group near-duplicate embeddings using an exact tiled comparison on their principal axes.

Identical vectors are deduplicated first. The distinct vectors are sorted along a Z-order curve over
the leading axes and partitioned into blocks of bounded size, which co-locates vectors that are
close on those axes. Block pairs whose bounding boxes are too far apart are pruned. Each task reads
its two blocks from the shared folder, so the number of times a vector is shuffled does not depend
on how many blocks it is compared with. Tasks emit one row per linked vector rather than per pair.

Pruning depends on the data. If the variance is concentrated in a few axes, each block is compared
with only a few others. If it is spread evenly over many axes, all block pairs are compared and only
early termination saves work.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log2,
    mode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from signalmine.functions.arrays import explode_range
from signalmine.graph.components import connected_components
from signalmine.llm import cosine_tiles, shared_files, tasks
from signalmine.llm.cosine_tiles import BOUNDING_BOX_AXES, PrincipalAxes, Block
from signalmine.operators.ordering import with_row_number
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.scratch import materialize, materialize_and_count, new_scratch_path
from signalmine.session import get_shuffle_partitions

NUMBERS_PER_BLOCK = 1 << 22
# Higher-dimensional vectors are not rotated, which caps the broadcast basis at 32 MB.
MAX_TURNED_LENGTH = 2048

_BOXES_PER_GROUP = 32
_BOX_DIMENSIONS = range(BOUNDING_BOX_AXES + 1)


def find_embedding_duplicate_groups(
    embeddings: DataFrame, threshold: float = 0.95, tile_size: int = 512
) -> DataFrame:
    """Return (vec_id, n_links, component_id, component_size, kept) per (vec_id, embedding) row.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``;
    there are no false negatives. ``n_links`` counts a row's direct neighbours. Each connected
    component is identified by its smallest id, and the row with that id is marked ``kept``.
    ``tile_size`` does not affect the result.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are preserved and linked like
    any other identical vectors, and all rows sharing the smallest id are kept. ``component_id`` is
    null only if every id in the component is null. Empty input produces empty output, and other
    columns are ignored.
    """
    if not 0 < threshold <= 1 or tile_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a tile needs a vector"
        )
    vector = col("embedding")
    key = struct(
        *(xxhash64(lit(salt), vector).alias(salt) for salt in ("upper", "lower"))
    )
    rows = embeddings.select(
        "vec_id", vector.alias("vector"), key.alias("key"), _is_valid_vector(vector)
    )
    distinct = rows.filter("is_usable").groupBy("key", "vector")
    distinct = distinct.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct, n_distinct = materialize_and_count(distinct, "distinct-vectors")

    groups = rows.filter(~col("is_usable")).select(
        "vec_id",
        lit(0).cast("long").alias("n_links"),
        col("vec_id").alias("component_id"),
        lit(1).cast("long").alias("component_size"),
    )
    if n_distinct:
        axes = embeddings.sparkSession.sparkContext.broadcast(
            compute_principal_axes(distinct)
        )
        nodes = index_by_space_filling_curve(distinct, axes)
        components = _assign_components(
            nodes, _compare_block_pairs(nodes, n_distinct, axes, threshold, tile_size)
        )
        valid_rows = rows.filter("is_usable").select("vec_id", "key")
        labelled = skew_lookup_join(valid_rows, components, ["key"], load=col("copies"))
        groups = labelled.select(*groups.columns).union(groups)
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def compute_principal_axes(vectors: DataFrame) -> PrincipalAxes:
    """Run PCA on the valid vectors of the most common dimension, aggregating moments in Spark."""
    dims = vectors.select(size("vector").alias("length"))
    dims = dims.filter(col("length") <= MAX_TURNED_LENGTH)
    dim = dims.agg(mode("length", deterministic=True)).first()[0]
    if dim is None:
        return PrincipalAxes(np.empty((0, 0)), np.empty(0), np.empty(0))

    def sum_moments(batches: tasks.Batches) -> tasks.Batches:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            for _, matrix in cosine_tiles.iter_matrices_by_dimension(batch["vector"]):
                augmented = np.column_stack(
                    [cosine_tiles.l2_normalise(matrix), np.ones(len(matrix))]
                )
                moments += augmented.T @ augmented
        if moments.any():
            yield pa.record_batch(
                {"entry": np.arange(moments.size), "moment": moments.ravel()}
            )

    selected = vectors.select("vector").filter(size("vector") == dim)
    partial_sums = tasks.map_batches(selected, sum_moments, "entry long, moment double")
    sums = partial_sums.groupBy("entry").agg(F.sum("moment")).toArrow().sort_by("entry")
    return PrincipalAxes.of_moments(sums[1].to_numpy().reshape(dim + 1, dim + 1))


def index_by_space_filling_curve(vectors: DataFrame, axes: Broadcast) -> DataFrame:
    """Add each vector's ``sketch`` and ``node``, its row number along the Z-order curve."""

    def add_keys_and_sketches(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            keys = np.empty(len(batch), np.int64)
            sketches = np.empty((len(batch), len(_BOX_DIMENSIONS)))
            for rows, matrix in cosine_tiles.iter_matrices_by_dimension(
                batch["vector"]
            ):
                rotated = axes.value.turn(matrix)
                keys[rows] = axes.value.curve_keys(rotated)
                sketches[rows] = cosine_tiles.compute_sketches(
                    rotated, BOUNDING_BOX_AXES
                )
            offsets = np.arange(len(batch) + 1) * len(_BOX_DIMENSIONS)
            sketch_array = pa.ListArray.from_arrays(offsets, sketches.ravel())
            yield batch.append_column("curve", pa.array(keys)).append_column(
                "sketch", sketch_array
            )

    schema = f"{vectors.schema.toDDL()}, curve long, sketch array<double>"
    keyed = tasks.map_batches(vectors, add_keys_and_sketches, schema)
    return with_row_number(keyed, [size("vector"), "curve", xxhash64("vector")], "node")


def find_candidate_block_pairs(
    sketches: DataFrame, n_blocks: int, threshold: float
) -> DataFrame:
    """Return block pairs (a, b), with a <= b, whose bounding boxes are close enough for a link.

    ``sketches`` holds (block, sketch) rows. Consecutive boxes are merged into a bounding volume
    hierarchy that is traversed top-down, so pairs of blocks in distant groups are never generated.
    """

    def merge_boxes(boxes: DataFrame, group: Column) -> DataFrame:
        low = array(*(F.min(col("low")[axis]) for axis in _BOX_DIMENSIONS)).alias("low")
        high = array(*(F.max(col("high")[axis]) for axis in _BOX_DIMENSIONS)).alias(
            "high"
        )
        return materialize(boxes.groupBy(group.alias("box")).agg(low, high), "boxes")

    def axis_distance(axis: int) -> Column:
        gaps = (col(f"low_{x}")[axis] - col(f"high_{y}")[axis] for x, y in ("ab", "ba"))
        return greatest(*gaps, lit(0.0))

    points = sketches.withColumns({"low": col("sketch"), "high": col("sketch")})
    levels = [merge_boxes(points, col("block"))]
    while _BOXES_PER_GROUP ** len(levels) < n_blocks:
        levels.append(merge_boxes(levels[-1], expr(f"box div {_BOXES_PER_GROUP}")))

    is_candidate = sum(
        axis_distance(axis) ** 2 for axis in _BOX_DIMENSIONS
    ) <= cosine_tiles.max_squared_distance(threshold)
    pairs = sketches.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for boxes in reversed(levels):
        for side in "ab":
            pairs = pairs.withColumn("child", explode_range(_BOXES_PER_GROUP))
            pairs = pairs.withColumn(side, col(side) * _BOXES_PER_GROUP + col("child"))
            pairs = pairs.join(boxes.toDF(side, f"low_{side}", f"high_{side}"), side)
        pairs = pairs.filter((col("a") <= col("b")) & is_candidate).select("a", "b")
        pairs = repartition_across_tasks(pairs, "a", "b")
    return pairs


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so it fails the first comparison.
    low = array_min(vector)
    high = array_max(vector)
    is_finite = (high < math.inf) & (low > -math.inf)
    is_zero = (low == 0) & (high == 0)
    is_valid = is_finite & ~is_zero & (size(array_compact(vector)) == size(vector))
    return coalesce(is_valid, lit(False)).alias("is_usable")


def _assign_blocks(nodes: DataFrame, max_block_size: int) -> tuple[DataFrame, int]:
    """Return ``nodes`` with a ``block`` column, and the number of blocks.

    High-dimensional vectors get smaller blocks without reducing the block size for other vectors.
    """
    dim = size("vector")
    dim_buckets = nodes.groupBy(ceil(log2(dim))).agg(
        F.min("node"), count("*"), F.max(dim)
    )
    block, n_blocks = lit(None), 0
    for _, first_node, n_nodes, max_dim in sorted(dim_buckets.collect()):
        block_size = min(max_block_size, max(NUMBERS_PER_BLOCK // max_dim, 1))
        bucket_block = n_blocks + expr(f"(node - {first_node}) div {block_size}")
        block = when(col("node") >= first_node, bucket_block).otherwise(block)
        n_blocks += math.ceil(n_nodes / block_size)
    return nodes.withColumn("block", block), n_blocks


def _compare_block_pairs(
    nodes: DataFrame, n_nodes: int, axes: Broadcast, threshold: float, tile_size: int
) -> DataFrame:
    """Return (node, parent, n_links), summed over the block pairs in which a node has a link."""
    spark = nodes.sparkSession
    # The pairs form a triangular matrix. This many bands per side gives each task a few grid cells.
    n_bands = math.isqrt(8 * get_shuffle_partitions(spark))
    blocked_nodes, n_blocks = _assign_blocks(
        nodes, max(math.ceil(n_nodes / n_bands), tile_size)
    )
    folder = shared_files.resolve_shared_folder(
        spark, new_scratch_path(spark, "vector-blocks")
    )
    blocked_nodes.select("block", "node", "copies", "vector").write.partitionBy(
        "block"
    ).parquet(folder)

    def compare_blocks(batches: tasks.Batches) -> tasks.Batches:
        file_system, path = shared_files.locate(folder)

        @lru_cache(maxsize=2)
        def read_block(block: int) -> Block:
            dataset = pq.ParquetDataset(
                f"{path}/block={block}", file_system, partitioning=None
            )
            return Block(dataset.read(use_threads=False), axes.value, tile_size)

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                yield read_block(a).compare(read_block(b), threshold)

    bands = {
        f"band_{side}": expr(f"{side} * {n_bands} div {n_blocks}") for side in "ab"
    }
    pairs = find_candidate_block_pairs(blocked_nodes, n_blocks, threshold).withColumns(
        bands
    )
    # Range-partition by grid cell to balance tasks and sum most of a node's counts within one task.
    sort_cols = [*bands, "a", "b"]
    pairs = pairs.repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    partial_counts = tasks.map_batches(
        pairs, compare_blocks, "node long, n_links long, parent long"
    )
    link_counts = partial_counts.groupBy("node", "parent").agg(
        F.sum("n_links").alias("n_links")
    )
    return materialize(link_counts, "vector-links")


def _assign_components(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return (key, copies, n_links, component_id, component_size) for each distinct vector."""
    edges = link_counts.filter(col("node") != col("parent")).select("node", "parent")
    members = (
        nodes.select("node", "key", "copies", "first_id")
        .join(
            link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(connected_components(edges).drop("size"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
    )
    members = materialize(members, "members")
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    labelled = skew_lookup_join(
        members, components, ["component"], load=col("component_size")
    )
    return materialize(labelled.drop("component", "node", "first_id"), "components")
