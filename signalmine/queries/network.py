"""Analyses of the drug-drug network built from registry signals, excluding combination products."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from signalmine.graph import network
from signalmine.graph.communities import communities
from signalmine.graph.components import network_components
from signalmine.graph.cores import core_numbers
from signalmine.graph.pagerank import pagerank
from signalmine.graph.triangles import find_signal_triangles
from signalmine.operators.scoring import find_signals
from signalmine.plans.stages import export_graph, store_signals
from signalmine.queries import inputs
from signalmine.schemas import SIGNALS, TRIPLE_COLUMNS
from signalmine.scratch import materialize
from signalmine.sources.gexf import read_gexf_edges, read_gexf_nodes, read_gexf_volumes

EDGES_PER_VOLUME = 5000


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one edge per drug pair, with its maximum EB05 and its reactions in rank order."""
    return network.build_graph_edges(_load_signals(spark, data_dir))


def interaction_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's node ID, degree and strength (weighted degree)."""
    return network.build_graph_nodes(_load_signals(spark, data_dir))


def export_interaction_gexf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the network of stored signals as GEXF and read back its edges."""
    return read_gexf_edges(spark, _export_gexf(spark, data_dir))


def export_measured_gexf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the network with metrics for node colour and size, and read back its nodes."""
    measures = (
        "degree",
        "strength",
        "n_signals",
        "component",
        "core_number",
        "pagerank",
    )
    return read_gexf_nodes(spark, _export_gexf(spark, data_dir, measures=measures))


def export_core_gexf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the network's 2-core as GEXF and read back its edges."""
    return read_gexf_edges(spark, _export_gexf(spark, data_dir, min_core=2))


def export_gexf_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full network into GEXF files small enough to render, and read back each file's edges."""
    return read_gexf_volumes(
        spark, _export_gexf(spark, data_dir, volume_edges=EDGES_PER_VOLUME)
    )


def interaction_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three drugs in which every pair has a signal."""
    signals = _load_signals(spark, data_dir).select(*TRIPLE_COLUMNS, "eb05")
    return find_signal_triangles(materialize(signals, "signals"))


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components, which can be assessed or visualised independently."""
    return network_components(graph_edges(spark, data_dir))


def interaction_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's weighted PageRank."""
    return pagerank(graph_edges(spark, data_dir)).withColumnRenamed("node", "drug")


def interaction_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's k-core number, used to prune the network for visualisation."""
    return core_numbers(graph_edges(spark, data_dir)).withColumnRenamed("node", "drug")


def interaction_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of drugs that interact mostly with each other."""
    members = communities(graph_edges(spark, data_dir))
    return members.withColumnsRenamed({"node": "drug", "size": "n_drugs"})


def _export_gexf(spark: SparkSession, data_dir: str, **export_options: Any) -> str:
    run_folder = inputs.create_run_folder(spark)
    store_signals(inputs.registry_totals(spark, data_dir), run_folder)
    gexf_path = f"{run_folder.path}/interactions.gexf"
    export_graph(spark, run_folder.locate(SIGNALS), gexf_path, **export_options)
    return gexf_path


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.drop_combination_products(
        find_signals(inputs.registry_totals(spark, data_dir))
    )
