"""Build an undirected network from signals, with one node per drug and one edge per drug pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from signalmine.operators.ordering import with_row_number
from signalmine.operators.skew import skew_lookup_join


def drop_combination_products(signals: DataFrame) -> DataFrame:
    """Drop signals with a ``/`` in either drug name, which marks a multi-drug product."""
    return signals.filter(~col("d1").contains("/") & ~col("d2").contains("/"))


def build_graph_edges(signals: DataFrame) -> DataFrame:
    """Return (d1, d2, weight, reactions) with each pair's maximum ``eb05`` and ranked reactions."""
    ranked = sort_array(collect_list(struct(-col("ebgm"), "reac")))
    return signals.groupBy("d1", "d2").agg(
        F.max("eb05").alias("weight"),
        array_join(ranked["reac"], "$").alias("reactions"),
    )


def build_graph_nodes(signals: DataFrame) -> DataFrame:
    """Return (node_id, label, degree, strength, n_signals) for each drug.

    Node IDs are assigned in order of first appearance in the signal ranking.
    """
    pairs = signals.groupBy("d1", "d2").agg(
        F.max("eb05").alias("weight"),
        F.max("ebgm").alias("ebgm"),
        count("*").alias("n_signals"),
    )
    drugs = (
        pairs.select("*", posexplode(array("d1", "d2")).alias("side", "label"))
        .groupBy("label")
        .agg(
            F.min(struct((-col("ebgm")).alias("rank"), "d1", "d2", "side")).alias(
                "debut"
            ),
            count("*").alias("degree"),
            F.sum("weight").alias("strength"),
            F.sum("n_signals").alias("n_signals"),
        )
    )
    numbered = with_row_number(drugs, ["debut"], "node_id")
    return numbered.select("node_id", "label", "degree", "strength", "n_signals")


def index_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (edge_id, source, target, weight, reactions), numbered by source and target."""
    for drug_col, endpoint in (("d1", "source"), ("d2", "target")):
        node_ids = nodes.select(
            col("label").alias(drug_col), col("node_id").alias(endpoint), "degree"
        )
        edges = skew_lookup_join(edges, node_ids, [drug_col], load=col("degree")).drop(
            drug_col, "degree"
        )
    numbered = with_row_number(edges, ["source", "target"], "edge_id")
    return numbered.select("edge_id", "source", "target", "weight", "reactions")
