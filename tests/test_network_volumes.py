"""Tests of exporting the network as a directory of self-contained GEXF files (volumes)."""

import os
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import raise_error

from signalmine.cli import main
from signalmine.plans.stages import export_graph
from signalmine.schemas import SIGNALS
from signalmine.session import create_local_df
from signalmine.sources.gexf import (
    read_gexf_edges,
    read_gexf_volumes,
    write_gexf_volumes,
)
from signalmine.sources.stages import write_stage
from tests.support import assert_same_rows, collect_rows

EDGES_DDL = "edge_id long, source long, target long, weight double, reactions string"
# Half of the edges connect to one hub; the rest form a chain.
PAIRS = [
    *(("A&<", f"É{i}") for i in range(50)),
    *((f"C{i:02}", f"C{i + 1:02}") for i in range(50)),
]


@pytest.fixture(scope="module")
def signals(spark, tmp_path_factory):
    rows = [
        (*pair, 'A "RASH"', 3, 1.0, 3.0, i * 37 % 101, 2.5)
        for i, pair in enumerate(PAIRS)
    ]
    signals_dir = f"{tmp_path_factory.mktemp('network')}/signals"
    write_stage(create_local_df(spark, rows, SIGNALS.ddl), signals_dir, SIGNALS)
    return signals_dir


@pytest.fixture
def pair(spark):
    nodes = create_local_df(spark, [(0, "A"), (1, "B")], "node_id long, label string")
    return nodes, create_local_df(spark, [(0, 0, 1, 2.0, "RASH")], EDGES_DDL)


def elements(path, tag: str) -> list[ElementTree.Element]:
    return ElementTree.parse(path).findall(f"{{*}}graph/{{*}}{tag}s/{{*}}{tag}")


def serialize_elements(paths, tag: str) -> list[bytes]:
    return [
        ElementTree.tostring(element)
        for path in paths
        for element in elements(path, tag)
    ]


def test_volumes_are_self_contained_and_match_single_file_export(
    spark, tmp_path, signals
):
    single_file = tmp_path / "whole.gexf"
    output_dir = tmp_path / "set"
    main(["graph", signals, str(single_file), "--measures", "degree"])
    main(
        [
            "graph",
            signals,
            f"{output_dir}/",
            "--measures",
            "degree",
            "--volume-edges",
            "8",
        ]
    )
    volumes = sorted(output_dir.glob("[!.]*"))

    assert [volume.name for volume in volumes] == [
        f"volume-{i:05}.gexf" for i in range(13)
    ]
    assert [len(elements(volume, "edge")) for volume in volumes] == [8] * 12 + [4]
    for volume in volumes:
        endpoints = {
            edge.get(attr)
            for edge in elements(volume, "edge")
            for attr in ("source", "target")
        }
        assert [node.get("id") for node in elements(volume, "node")] == sorted(
            endpoints, key=int
        )
    assert serialize_elements(volumes, "edge") == serialize_elements(
        [single_file], "edge"
    )
    assert set(serialize_elements(volumes, "node")) == set(
        serialize_elements([single_file], "node")
    )
    expected = [
        (*row, row[2] // 8)
        for row in collect_rows(read_gexf_edges(spark, str(single_file)))
    ]
    assert_same_rows(read_gexf_volumes(spark, str(output_dir)), expected)


def test_max_records_per_file_does_not_split_volumes(spark, tmp_path, signals):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "30")
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    export_graph(session, signals, f"{tmp_path}/set", volume_edges=25)
    assert [len(elements(volume, "edge")) for volume in tmp_path.glob("set/[!.]*")] == [
        25
    ] * 4
    assert_same_rows(
        read_gexf_volumes(session, f"{tmp_path}/set").select("d1", "d2"), PAIRS
    )


def test_graph_without_edges_writes_one_empty_volume(spark, tmp_path, pair):
    write_gexf_volumes(pair[0], pair[1].limit(0), f"{tmp_path}/set", 10)
    (volume,) = tmp_path.glob("set/[!.]*")
    assert elements(volume, "node") == elements(volume, "edge") == []
    assert read_gexf_volumes(spark, f"{tmp_path}/set").isEmpty()


def test_export_cleans_up_on_failure_and_does_not_overwrite(spark, tmp_path, pair):
    (nodes, edges), output_dir = pair, f"{tmp_path}/set"
    failing_df = spark.range(2).select(
        "id", raise_error("a made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="a made-up failure"):
        write_gexf_volumes(failing_df.toDF(*nodes.columns), edges, output_dir, 10)
    with pytest.raises(ValueError, match="at least one edge"):
        write_gexf_volumes(nodes, edges, output_dir, 0)
    assert not os.listdir(tmp_path)

    write_gexf_volumes(nodes, edges, output_dir, 10)
    with pytest.raises(FileExistsError):
        write_gexf_volumes(nodes, edges.limit(0), output_dir, 10)
    assert_same_rows(
        read_gexf_volumes(spark, output_dir), [("A", "B", 0, 0, 1, 2.0, "RASH", 0)]
    )
