"""Build and verify Merkle manifests: a dataset root digest plus an inclusion proof for every row.

Each source has a tree over its rows, and a top tree combines the sources' subroots. Trees are built
level by level, and no step groups more than one node's children, regardless of source size.

Proofs are computed by pointer jumping. Each node holds a proof *segment*: the siblings on the path
to one of its ancestors, initially its parent. Each self-join appends that ancestor's segment and
doubles the distance covered, so a tree of depth d needs log2(d) joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lead,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from signalmine.operators.ordering import with_row_number, with_running_sums
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize, materialize_with_metrics

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE = _NO_ENTRY = -1
_ENTRY_COLUMNS = ["doc_id", "source", "position"]


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<value>`` or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _sha256_concat(*(coalesce(field, lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: _sha256_concat(step["before"], digest, step["after"]),
    )


def concat_proof_siblings(proof: Column | str) -> Column:
    """Concatenate a proof's sibling digests, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: concat(step.before, step.after)), ""
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, arity: int = 3
) -> DataFrame:
    """Build and materialize a manifest with one entry per input row.

    Returns (doc_id, source, position, leaf, subroot, root, proof).

    Leaves are sorted by source (bytewise, nulls first), then ``doc_id``, and ``position`` is the
    row number in that order. Each group of ``arity`` consecutive nodes (possibly fewer at the end
    of a level) is reduced to the SHA-256 of their hex digests, until one node remains. ``proof``
    has one (before, after) step per level, from the leaf up, holding the concatenated digests of
    the left and right siblings.

    Null and empty fields hash differently, and long texts are not truncated. Null IDs sort last,
    rows with the same ID are ordered by leaf digest, and duplicate rows each get a leaf. Empty
    input returns an empty manifest. Columns not in ``fields`` are ignored.
    """
    if arity < 2:
        raise ValueError("a node needs room for at least two children")
    levels = _build_tree_levels(_build_leaves(docs, fields), arity)
    subroots = (
        _union_levels(levels).filter("is_top").select("tree", "digest", "n_leaves")
    )
    subroots = materialize(subroots, "subroots")
    top_leaves = subroots.withColumns({"index": col("tree"), "tree": lit(_TOP_TREE)})
    top_levels = _build_tree_levels(top_leaves, arity)
    root = next((row.digest for row in top_levels[-1].take(1)), None)

    leaves = levels[0].select(
        *_ENTRY_COLUMNS,
        "tree",
        col("digest").alias("leaf"),
        *_initial_pointer_columns(arity),
    )
    node_key = _node_key("tree", "level", "index").alias("node")
    inner = _union_levels([*levels[1:], *top_levels]).select(
        node_key, "n_leaves", *_initial_pointer_columns(arity)
    )
    leaves_with_proofs = _pointer_jump_to_root(
        leaves, inner, len(levels) + len(top_levels) - 1
    )
    manifest = skew_lookup_join(
        leaves_with_proofs, subroots, ["tree"], load=col("n_leaves")
    ).select(
        *_ENTRY_COLUMNS,
        "leaf",
        col("digest").alias("subroot"),
        lit(root).cast("string").alias("root"),
        col("segment").alias("proof"),
    )
    return materialize(manifest, "manifest")


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify each row of ``docs`` against a materialized manifest.

    Returns the row's manifest entry plus ``folded_root`` and ``verified``.

    Each row is rehashed, and is verified if the root recomputed from its entry's proof equals the
    manifest root. ``docs`` may be any subset of the dataset. If several entries share the row's ID
    (compared null-safely), the first with the same leaf digest is used, or else the first overall.
    Rows whose ID has no entry get nulls and fail verification. Duplicate rows are preserved, empty
    input returns an empty result, and columns not in ``fields`` are ignored.

    An attacker who can modify a copy of the data can often modify its manifest too. If the
    publisher's ``trusted_root`` is given, a row is verified only if its proof contains only hex
    digests and yields that root.
    """

    def get_first_entries(key_name: str, *key_columns: str) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe.
        entries = manifest.groupBy(struct(*key_columns).alias(key_name))
        return entries.agg(
            F.min("position").alias(f"by_{key_name}"),
            F.count("*").alias(f"n_{key_name}"),
        )

    doc_leaves = materialize(
        docs.select("doc_id", leaf_digest(fields).alias("leaf")), "claimed-leaves"
    )
    for key_name, key_columns in {
        "content": ["doc_id", "leaf"],
        "id": ["doc_id"],
    }.items():
        doc_leaves = doc_leaves.withColumn(key_name, struct(*key_columns))
        doc_leaves = skew_lookup_join(
            doc_leaves,
            get_first_entries(key_name, *key_columns),
            [key_name],
            "left",
            load=col(f"n_{key_name}"),
        )
    entry_position = coalesce("by_content", "by_id", lit(_NO_ENTRY)).alias("entry")
    doc_leaves = materialize(
        doc_leaves.select("doc_id", col("leaf").alias("claimed"), entry_position),
        "claims",
    )
    entries = manifest.drop("doc_id").withColumn("entry", col("position"))
    is_verified = col("folded_root") == col("root")
    if trusted_root is not None:
        # Without this check, a proof step could encode a published row whose text contains a
        # forged row's digest.
        has_only_digests = ~concat_proof_siblings("proof").rlike("[^0-9a-f]")
        is_verified = (col("folded_root") == trusted_root) & has_only_digests
    return (
        skew_lookup_join(doc_leaves, entries, ["entry"], "left")
        .select(
            *manifest.columns,
            compute_root_from_proof("claimed", "proof").alias("folded_root"),
        )
        .withColumn("verified", coalesce(is_verified, lit(False)))
    )


def find_missing_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return (doc_id, leaf, n_missing) for rows with fewer copies in ``docs`` than in the manifest.

    Inclusion proofs cannot detect deletions, since a deleted row is never checked. The original
    version of a modified row also counts as missing. Null IDs match each other, empty input reports
    the whole manifest as missing, and columns not in ``fields`` are ignored.
    """
    expected = manifest.select("doc_id", "leaf", lit(1).alias("n_missing"))
    actual = docs.select("doc_id", leaf_digest(fields), lit(-1))
    grouped = expected.union(actual).groupBy("doc_id", "leaf")
    return grouped.agg(F.sum("n_missing").alias("n_missing")).filter(
        col("n_missing") > 0
    )


def _sha256_concat(*parts: Column | str) -> Column:
    return sha2(concat(*parts), 256)


def _node_key(tree: Column | str, level: Column | str, index: Column | str) -> Column:
    return struct(tree, level, index).cast("struct<tree long, level int, index long>")


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (level.drop(*_ENTRY_COLUMNS) for level in levels)
    )


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each row's digest and ``index`` in its source's ``tree``, using one global sort."""
    digests = docs.select("doc_id", "source", leaf_digest(fields).alias("digest"))
    digests = materialize(digests, "leaves")
    numbered = with_row_number(
        digests, ["source", asc_nulls_last("doc_id"), "digest"], "position"
    )
    source_counts = digests.groupBy("source").count()
    join_key = struct("source").alias("group")
    trees = with_running_sums(
        source_counts, ["source"], n_trees=lit(1), end=col("count")
    )
    trees = trees.select(join_key, "count", "n_trees", "end")
    return skew_lookup_join(
        numbered.select("*", join_key), trees, ["group"], load=col("count")
    ).select(
        *_ENTRY_COLUMNS,
        (col("n_trees") - 1).alias("tree"),
        (col("position") - col("end") + col("count")).alias("index"),
        "digest",
        lit(1).cast("long").alias("n_leaves"),
    )


def _build_tree_levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Build and materialize the tree levels bottom-up from (tree, index, digest, n_leaves) nodes.

    ``before`` and ``after`` hold the digests of a node's left and right siblings. ``is_top`` is
    true if it is the only node on its level of the tree.
    """
    parent_index = expr(f"index div {arity}")
    sibling_window = Window.partitionBy("tree", parent_index).orderBy("index")

    def concat_siblings(offsets: range) -> Column:
        return concat_ws(
            "", *(lead("digest", offset).over(sibling_window) for offset in offsets)
        )

    sibling_columns = {
        "before": concat_siblings(range(1 - arity, 0)),
        "after": concat_siblings(range(1, arity)),
        "family_leaves": F.sum("n_leaves").over(
            Window.partitionBy("tree", parent_index)
        ),
    }
    is_top = (col("index") == 0) & (col("after") == "")
    levels = []
    for level in count():
        nodes = nodes.withColumns(sibling_columns)
        nodes = nodes.withColumns({"level": lit(level), "is_top": is_top})
        nodes, metrics = materialize_with_metrics(
            nodes, "level", n=count_if(~col("is_top"))
        )
        levels.append(nodes)
        if not metrics["n"]:
            return levels
        nodes = nodes.filter((col("before") == "") & ~col("is_top")).select(
            "tree",
            parent_index.alias("index"),
            _sha256_concat("digest", "after").alias("digest"),
            col("family_leaves").alias("n_leaves"),
        )


def _initial_pointer_columns(arity: int) -> list[Column]:
    """Return the initial ``ancestor`` and ``segment`` columns for pointer jumping.

    A subroot points to its leaf in the top tree with an empty segment. The root points to itself.
    """
    is_top, tree = col("is_top"), col("tree")
    ancestor = (
        when(~is_top, _node_key(tree, col("level") + 1, expr(f"index div {arity}")))
        .when(tree != _TOP_TREE, _node_key(lit(_TOP_TREE), lit(0), tree))
        .otherwise(_node_key(tree, "level", "index"))
    )
    segment = when(~is_top, array(struct("before", "after"))).otherwise(array())
    return [ancestor.alias("ancestor"), segment.alias("segment")]


def _pointer_jump_to_root(
    leaves: DataFrame, inner: DataFrame, max_depth: int
) -> DataFrame:
    """Double the pointer stride until it covers ``max_depth``, the longest path to the root."""
    stride = 1
    while stride < max_depth:
        inner = materialize(inner, "segments")
        stride = 2 * stride
        leaves = _jump(leaves, inner)
        # In a source tree, pointers now only target levels divisible by the stride; drop the rest.
        is_target = (col("node.level") % stride == 0) | (col("node.tree") == _TOP_TREE)
        inner = _jump(inner.filter(is_target), inner)
    return leaves


def _jump(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    """Point each node to its ancestor's ancestor, salting the join by the ancestor's leaf count."""
    column_renames = {
        "ancestor": "next_ancestor",
        "segment": "next_segment",
        "n_leaves": "load",
    }
    ancestors = inner.withColumnsRenamed(column_renames).withColumnRenamed(
        "node", "ancestor"
    )
    pointer_updates = {
        "ancestor": col("next_ancestor"),
        "segment": concat("segment", "next_segment"),
    }
    joined = skew_lookup_join(nodes, ancestors, ["ancestor"], load=col("load"))
    return joined.withColumns(pointer_updates).select(*nodes.columns)
