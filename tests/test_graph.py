"""Tests of GEXF export and graph algorithms on inputs that break naive implementations."""

import itertools
import random
from collections import Counter
from xml.etree import ElementTree

import pytest
from pytest import approx

from signalmine.graph.communities import communities
from signalmine.graph.components import connected_components, final_parents
from signalmine.graph.cores import core_numbers
from signalmine.graph.pagerank import pagerank
from signalmine.graph.triangles import find_signal_triangles
from signalmine.plans.stages import export_graph
from signalmine.queries import network
from signalmine.schemas import SIGNALS
from signalmine.session import create_local_df
from signalmine.sources.multipart import MountedUpload
from signalmine.sources.stages import write_stage
from tests.support import assert_same_rows

GEXF_NAMESPACES = {"": "http://www.gexf.net/1.2draft"}


def make_edges_df(spark, pairs):
    return create_local_df(
        spark, [(a, b, 1.0) for a, b in pairs], "d1 long, d2 long, weight double"
    )


def export_and_parse_gexf(spark, output_dir, signals):
    rows = [
        (d1, d2, reac, 3, 1.0, 3.0, ebgm, eb05) for d1, d2, reac, ebgm, eb05 in signals
    ]
    write_stage(
        create_local_df(spark, rows, SIGNALS.ddl), f"{output_dir}/signals", SIGNALS
    )
    export_graph(spark, f"{output_dir}/signals", f"{output_dir}/graph.gexf")
    return ElementTree.parse(output_dir / "graph.gexf").getroot()


def test_gexf_round_trips_through_xml_parser(salting_spark, tmp_path):
    markup = '<A&B> "É"\t\''
    signals = [
        ("C", "D", "WEAK", 5.0, 4.567),
        ("C", "D", "TIE2", 7.0, 2.0),
        ("C", "D", "TIE1 &amp;", 7.0, 2.0),
        (markup, "D", "BELL\a", 9.0, 3.0),
        ("C", "X/Y", "DROPPED", 99.0, 50.0),
    ]
    root = export_and_parse_gexf(salting_spark, tmp_path, signals)
    assert root.find("graph", GEXF_NAMESPACES).get("defaultedgetype") == "undirected"
    nodes = [
        (node.get("id"), node.get("label"))
        for node in root.iterfind(".//nodes/node", GEXF_NAMESPACES)
    ]
    assert nodes == [("0", markup), ("1", "D"), ("2", "C")]
    edges = [
        (
            *edge.attrib.values(),
            edge.find("attvalues/attvalue", GEXF_NAMESPACES).get("value"),
        )
        for edge in root.iterfind(".//edges/edge", GEXF_NAMESPACES)
    ]
    assert edges == [
        ("0", "0", "1", "3.00", "BELL\N{REPLACEMENT CHARACTER}"),
        ("1", "2", "1", "4.57", "TIE1 &amp;$TIE2$WEAK"),
    ]


def test_empty_input_exports_empty_gexf(spark, tmp_path):
    root = export_and_parse_gexf(spark, tmp_path, [])
    assert (
        len(root.find(".//nodes", GEXF_NAMESPACES))
        == len(root.find(".//edges", GEXF_NAMESPACES))
        == 0
    )


def test_failed_export_cleans_up_and_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_upload(*_):
        raise OSError("a made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(MountedUpload, "complete", fail_upload)
        export_and_parse_gexf(spark, tmp_path, [("A", "B", "X", 5.0, 3.0)])
    assert [path.name for path in tmp_path.iterdir()] == ["signals"]
    export_graph(spark, f"{tmp_path}/signals", f"{tmp_path}/graph.gexf")
    assert (
        len(
            ElementTree.parse(tmp_path / "graph.gexf").findall(
                ".//edge", GEXF_NAMESPACES
            )
        )
        == 1
    )
    with pytest.raises(FileExistsError):
        export_graph(spark, f"{tmp_path}/signals", f"{tmp_path}/graph.gexf")


def test_dense_graph_triangles_match_brute_force(salting_spark):
    rng, drugs = random.Random(0), "ABCDEFGHIJKLMN"
    bounds = {
        pair: {reac: rng.uniform(2, 9) for reac in rng.sample("XYZ", rng.randint(1, 3))}
        for pair in rng.sample(list(itertools.combinations(drugs, 2)), 60)
    }
    expected = []
    for nodes in itertools.combinations(drugs, 3):
        edges = [bounds.get(pair) for pair in itertools.combinations(nodes, 2)]
        if all(edges):
            shared_reactions = set.intersection(*map(set, edges))
            expected.append(
                (
                    *nodes,
                    min(max(edge.values()) for edge in edges),
                    len(shared_reactions),
                )
            )
    rows = [
        (*pair, *signal)
        for pair, signals in bounds.items()
        for signal in signals.items()
    ]
    signals = create_local_df(
        salting_spark, rows, "d1 string, d2 string, reac string, eb05 double"
    )
    assert_same_rows(find_signal_triangles(signals), expected)


def test_connected_components_of_long_chain_and_star(salting_spark):
    pairs = (
        [(i, i + 1) for i in range(2999)]
        + [(9000, i) for i in range(5000, 5500)]
        + [(-1, -1)]
    )
    edges = make_edges_df(salting_spark, pairs).drop("weight").repartition(5)
    expected = [(i, 0, 3000) for i in range(3000)] + [(-1, -1, 1)]
    expected += [(i, 5000, 501) for i in [*range(5000, 5500), 9000]]
    assert_same_rows(connected_components(edges), expected)


def test_core_numbers_of_clique_with_long_tail_and_ring(spark):
    clique = list(itertools.combinations(range(5), 2))
    tail = [(i, i + 1) for i in range(4, 1500)]
    ring = [(0, 2000), *((i, i + 1) for i in range(2000, 2100)), (1, 2100)]
    cores = core_numbers(make_edges_df(spark, clique + tail + ring)).collect()
    assert Counter(row.core_number for row in cores) == {4: 5, 1: 1496, 2: 101}


def test_pagerank_of_star_graph(spark):
    n_leaves, damping = 50, 0.6
    hub_score = (1 + damping * n_leaves) / ((n_leaves + 1) * (1 + damping))
    scores = pagerank(
        make_edges_df(spark, [(0, i + 1) for i in range(n_leaves)]), damping, 1e-9
    )
    assert_same_rows(
        scores,
        [(0, hub_score)]
        + [(i + 1, (1 - hub_score) / n_leaves) for i in range(n_leaves)],
    )


def test_recovers_planted_communities(spark):
    rng = random.Random(1)
    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(120), 2)
        if rng.random() < (0.5 if a // 20 == b // 20 else 0.01)
    ]
    members = communities(make_edges_df(spark, pairs)).select(
        "node", "community", "size"
    )
    assert_same_rows(members, [(node, node // 20 * 20, 20) for node in range(120)])


@pytest.mark.parametrize(
    ("n_edges", "rise"), [(2999, 0.0), (3000, 0.01)], ids=["chain", "ring"]
)
def test_communities_converge_in_few_levels_on_long_paths(
    spark, monkeypatch, n_edges, rise
):
    levels = []
    monkeypatch.setattr(
        "signalmine.graph.communities.final_parents",
        lambda parent_levels: levels.extend(parent_levels)
        or final_parents(parent_levels),
    )
    edges = [(i, (i + 1) % 3000, 1 + rise * i) for i in range(n_edges)]
    rows = communities(
        create_local_df(spark, edges, "d1 long, d2 long, weight double")
    ).collect()
    strength_shares = Counter()
    total_strength = sum(row.strength for row in rows)
    for row in rows:
        strength_shares[row.community] += row.strength / total_strength
    internal_share = (
        sum(row.strength * row.inside_share for row in rows) / total_strength
    )
    assert (
        internal_share - sum(share**2 for share in strength_shares.values()) > 0.9
        and len(levels) < 36
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_community_metrics_are_consistent_with_edges(request, salting_spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = network.interaction_communities(salting_spark, data_dir).collect()
    community = {row.drug: row.community for row in rows}
    strength, internal_strength = Counter(), Counter()
    for d1, d2, weight, _ in network.graph_edges(salting_spark, data_dir).collect():
        for drug in (d1, d2):
            strength[drug] += weight
            internal_strength[drug] += weight * (community[d1] == community[d2])
    assert (
        len(rows) == len(strength) and internal_strength.total() >= strength.total() / 2
    )
    for row in rows:
        members = [drug for drug in community if community[drug] == row.community]
        assert (row.community, row.n_drugs) == (
            min(members, key=str.encode),
            len(members),
        )
        assert row.strength == approx(strength[row.drug])
        assert row.inside_share == approx(
            internal_strength[row.drug] / strength[row.drug]
        )
