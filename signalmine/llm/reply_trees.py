"""Convert reply trees to formatted conversations using only DataFrame operations.

Iterative self-joins use pointer doubling to compute the length and score of each message's path
from the root. The leaves are then ranked, and the selected paths are reconstructed from the stored
ancestor tables, largest jump first. A tree of depth d takes 2 log d joins on narrow rows that carry
a digest instead of the text.

Texts are shuffled once, to the task that formats their tree. For a skewed tree, they are first
pruned across all tasks to those on its selected paths, so a task reads little more than it outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    md5,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from signalmine.llm.chat_template import format_turns
from signalmine.operators.ordering import with_row_number
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

BRANCH_COLUMNS = ["tree_id", "branch", "leaf_id", "score"]
CROWDED_TREE_ROWS = 10_000


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format linear conversations of (conv_id, turn, role, text) like :func:`format_reply_trees`.

    Each row is treated as a reply to the previous one, and no rows are dropped. Null turns sort
    last, ties on turn are broken by role and text hash, and rows with a null ``conv_id`` form one
    conversation. Empty input produces no conversations. Other columns are ignored.
    """
    turns = conversations.select(
        col("conv_id").alias("tree_id"), "turn", "role", "text"
    )
    order = ["tree_id", asc_nulls_last("turn"), "role", "digest"]
    metadata = with_row_number(
        turns.select("tree_id", "turn", "role", _text_digest()), order, "message_id"
    )
    metadata = metadata.withColumns(
        {"parent_id": col("message_id") - 1, "score": lit(0.0)}
    )
    return _format_best_paths(metadata, turns, branches=1)


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return (tree_id, branch, leaf_id, score, text, spans) for each tree's top-ranked paths.

    ``messages`` has columns (tree_id, message_id, parent_id, role, text, score). Root-to-leaf paths
    are ranked by mean score, then by length, then by smallest leaf id, and the top ``branches`` are
    formatted by :func:`signalmine.llm.chat_template.format_turns`.

    A message is a root if its parent is null or not in its tree. Messages in a cycle and their
    descendants have no root and are dropped. A null score defaults to 0, a null role or text is
    treated as empty, and null is a valid tree or message id. Rows with the same ids are
    deduplicated, keeping the highest score. Text is never truncated. Other columns are ignored.
    """
    metadata = messages.select(
        "tree_id", "message_id", "parent_id", "score", "role", _text_digest()
    )
    return _format_best_paths(metadata, messages, branches)


def _text_digest() -> Column:
    return unhex(md5("text")).alias("digest")


def _format_best_paths(
    metadata: DataFrame, texts: DataFrame, branches: int
) -> DataFrame:
    """Format the top paths in ``metadata``, looking up message text in ``texts`` by digest."""

    def build_node_key(column: str) -> Column:
        return struct("tree_id", col(column).alias("id"))

    parent = when(isnotnull("parent_id"), build_node_key("parent_id")).alias("up")
    total_score = zeroifnull("score").cast("double").alias("total")
    version = struct(total_score, parent, "role", "digest")
    nodes = metadata.groupBy(build_node_key("message_id").alias("node")).agg(
        F.max(version).alias("best")
    )
    nodes = materialize(nodes.select("node", "best.*"), "messages")

    edges = nodes.select("node", "total", "up", lit(1).cast("long").alias("depth"))
    rooted, ancestor_tables = _build_ancestor_tables(edges)
    path_nodes = _expand_paths(
        _select_top_leaves(rooted, ancestor_tables[0], branches), ancestor_tables
    )
    path_nodes = path_nodes.join(nodes, "node").select(
        *BRANCH_COLUMNS, "turn", "role", "digest"
    )
    texts = _prune_texts(texts.select("tree_id", _text_digest(), "text"), path_nodes)

    text = first("text", ignorenulls=True).over(Window.partitionBy("tree_id", "digest"))
    partitioned = path_nodes.unionByName(texts, allowMissingColumns=True).repartition(
        "tree_id"
    )
    return format_turns(
        partitioned.withColumn("text", text).dropna(subset="turn"), BRANCH_COLUMNS
    )


def _prune_texts(texts: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """For skewed trees, deduplicate ``texts`` and keep only those referenced by ``path_nodes``."""
    tree_hash = xxhash64("tree_id").alias("tree")
    skewed_trees = (
        texts.groupBy(tree_hash).count().filter(col("count") > CROWDED_TREE_ROWS)
    )
    skewed_trees, n_skewed = materialize_and_count(skewed_trees, "crowded-trees")
    if not n_skewed:
        return texts
    keyed = texts.select(tree_hash, "*")
    regular_texts, skewed_texts = (
        skew_lookup_join(keyed, skewed_trees, ["tree"], how, col("count"))
        for how in ("left_anti", "left_semi")
    )
    join_keys = ["tree", "digest"]
    pruned_texts = skewed_texts.dropDuplicates(join_keys).join(
        path_nodes.select(tree_hash, "digest").distinct(), join_keys
    )
    return regular_texts.unionByName(pruned_texts).drop("tree")


def _build_ancestor_tables(state: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return (node, total, depth) for nodes that reach a root, and the ancestor tables.

    Table k maps each node to its ancestor 2**k levels up. Each row of ``state`` aggregates the
    ``depth`` messages from ``node`` (inclusive) to ``up`` (exclusive).
    """
    rooted = []
    ancestor_tables = []
    n_unresolved = None
    while True:
        state, metrics = materialize_with_metrics(
            state, "ancestors", climbing=count("up")
        )
        unresolved = state.filter(isnotnull("up"))
        rooted.append(state.filter(isnull("up")))
        ancestor_tables.append(unresolved.select("node", "up"))
        # Each join resolves at least one message to its root, unless only cycles remain.
        if metrics["climbing"] in (0, n_unresolved):
            return reduce(DataFrame.unionByName, rooted), ancestor_tables
        n_unresolved = metrics["climbing"]
        all_nodes = reduce(DataFrame.unionByName, rooted, unresolved)
        ancestors = all_nodes.select("node", struct("total", "up", "depth")).toDF(
            "up", "next"
        )
        state = skew_lookup_join(unresolved, ancestors, ["up"], "left").select(
            "node",
            (col("total") + zeroifnull("next.total")).alias("total"),
            "next.up",
            (col("depth") + zeroifnull("next.depth")).alias("depth"),
        )


def _select_top_leaves(
    rooted: DataFrame, parents: DataFrame, branches: int
) -> DataFrame:
    """Return (branch columns, node, turn) for the top ``branches`` leaves of each tree.

    Each task keeps only its local top leaves before the shuffle by tree.
    """
    internal_nodes = parents.select(col("up").alias("node")).distinct()
    leaves = rooted.join(internal_nodes, "node", "left_anti").select(
        "node.tree_id",
        col("node.id").alias("leaf_id"),
        (col("total") / col("depth")).alias("score"),
        "node",
        (col("depth") - 1).alias("turn"),
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("turn"), "leaf_id"
    )
    ranked = leaves.withColumn("branch", row_number().over(rank_window))
    return materialize(ranked.filter(col("branch") <= branches), "branches")


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path, with the same schema as ``leaves``.

    Each distance is a unique sum of power-of-two jumps, so each ancestor is reached exactly once.
    """
    path_nodes = leaves
    for level in reversed(range(len(ancestor_tables) - 1)):
        ancestors = path_nodes.filter(col("turn") >= 1 << level).join(
            ancestor_tables[level], "node"
        )
        ancestors = ancestors.withColumns(
            {"node": col("up"), "turn": col("turn") - (1 << level)}
        )
        path_nodes = path_nodes.unionByName(
            materialize(ancestors.drop("up"), "path-members")
        )
    return path_nodes
