"""Read and write the network as GEXF 1.2 for graph viewers, in one file or multiple volumes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    from_xml,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
)

from signalmine.functions.arrays import with_pushdown_barrier
from signalmine.functions.text import escape_xml_attribute
from signalmine.operators.skew import skew_lookup_join
from signalmine.session import create_local_df
from signalmine.sources import filesystem
from signalmine.sources.multipart import Upload
from signalmine.sources.single_file import write_single_file

# Static XML sections: before the nodes, between nodes and edges, and after the edges.
_HEADER_LINES = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    "<meta><creator>signalmine</creator><description>Drug pairs with signals</description></meta>",
    '<graph mode="static" defaultedgetype="undirected">',
    '<attributes class="edge"><attribute id="0" title="reactions" type="string"/></attributes>',
)
_NODES_TO_EDGES_LINES = ("</nodes>", "<edges>")
_FOOTER_LINES = ("</edges>", "</graph>", "</gexf>")

# Spark types not listed here are written as strings.
_SPARK_TO_GEXF_TYPES = {
    "bigint": "long",
    "boolean": "boolean",
    "double": "double",
    "float": "float",
    "int": "integer",
}

_NODE_ATTRIBUTES_TAG = '<attributes class="node">'
_NODE_TEMPLATE = '<node id="%d" label="%s"/>'
_NODE_WITH_VALUES_TEMPLATE = '<node id="%d" label="%s"><attvalues>%s</attvalues></node>'
_EDGE_TEMPLATE = (
    '<edge id="%d" source="%d" target="%d" weight="%.2f">'
    '<attvalues><attvalue for="0" value="%s"/></attvalues></edge>'
)


def render_gexf_lines(
    nodes: DataFrame, edges: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Render sequentially numbered nodes and edges as (pos, line) rows, one element per line.

    ``attributes`` lists extra ``nodes`` columns to write as typed attributes. Nulls are omitted.
    """
    header = _render_header(nodes, attributes)
    separator_offset = len(header) + nodes.count()
    edges_offset = separator_offset + len(_NODES_TO_EDGES_LINES)
    static_lines = [
        *enumerate(header),
        *enumerate(_NODES_TO_EDGES_LINES, separator_offset),
        *enumerate(_FOOTER_LINES, edges_offset + edges.count()),
    ]
    return (
        create_local_df(nodes.sparkSession, static_lines, "pos bigint, line string")
        .union(nodes.select(col("node_id") + len(header), _render_node(attributes)))
        .union(edges.select(col("edge_id") + edges_offset, _render_edge()))
    )


def write_gexf(
    nodes: DataFrame,
    edges: DataFrame,
    path: str,
    upload: Upload | None = None,
    attributes: Sequence[str] = (),
) -> None:
    """Write the network to a single new GEXF file. An interrupted export is safe to rerun.

    Tasks render and upload the parts; see :func:`signalmine.sources.single_file.write_single_file`.
    Nodes and edges are written in ID order without an additional sort.
    """
    write_single_file(render_gexf_lines(nodes, edges, attributes), path, upload)


def write_gexf_volumes(
    nodes: DataFrame,
    edges: DataFrame,
    output_dir: str,
    max_edges: int,
    attributes: Sequence[str] = (),
) -> None:
    """Write ``volume-00000.gexf``, ... to a new directory, with up to ``max_edges`` edges each.

    Each volume is self-contained, with a contiguous range of edges and only their endpoint nodes.
    IDs are global, so a viewer can merge any volumes. A network without edges produces one empty
    volume. Spark's native writer makes the write parallel on any file system, and a hub's edges are
    split across volumes like any others. The output is committed only once all volumes are written.
    """
    spark = nodes.sparkSession
    output_dir = output_dir.rstrip("/")
    if max_edges < 1:
        raise ValueError("a volume needs room for at least one edge")
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    n_volumes = max(math.ceil(edges.count() / max_edges), 1)
    edges = edges.withColumn("volume", expr(f"edge_id div {max_edges}"))
    lines = _render_volume_lines(nodes, edges, n_volumes, attributes)
    sorted_lines = lines.repartition("volume").sortWithinPartitions(
        "volume", "section", "pos"
    )
    writer = sorted_lines.select("volume", "line").write.partitionBy("volume")
    with filesystem.temporary_folder(spark, output_dir) as staging_dir:
        writer.option("maxRecordsPerFile", 0).text(
            f"{staging_dir}/parts", "none", lineSep="\n"
        )
        filesystem.make_dirs(spark, f"{staging_dir}/named")
        for volume in range(n_volumes):
            partition_dir = f"{staging_dir}/parts/volume={volume}"
            (part_file,) = (
                name
                for name in filesystem.list_dir(spark, partition_dir)
                if name.startswith("part-")
            )
            filesystem.commit_path(
                spark,
                f"{partition_dir}/{part_file}",
                f"{staging_dir}/named/volume-{volume:05}.gexf",
            )
        filesystem.commit_path(spark, f"{staging_dir}/named", output_dir)


def read_gexf_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``node_id``, ``label`` and the declared attributes from :func:`write_gexf` output."""
    lines = spark.read.text(path)
    declarations = lines.filter(lines.value.startswith(_NODE_ATTRIBUTES_TAG)).take(1)
    attribute_specs = [
        element.attrib
        for (line,) in declarations
        for element in ElementTree.fromstring(line)
    ]
    ddl = "_id bigint, _label string, attvalues struct<attvalue array<%s>>"
    nodes = _parse_elements(lines, "node", ddl % "struct<_for string, _value string>")
    values = map_from_entries("attvalues.attvalue")
    attributes = (
        values[spec["id"]].cast(spec["type"]).alias(spec["title"])
        for spec in attribute_specs
    )
    return nodes.select(
        col("_id").alias("node_id"), col("_label").alias("label"), *attributes
    )


def read_gexf_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read edges from :func:`write_gexf` output, with endpoint labels ``d1`` and ``d2``."""
    return _parse_labelled_edges(spark.read.text(path))


def read_gexf_volumes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read :func:`write_gexf_volumes` edges with their ``volume``, resolving labels per volume."""
    volume = regexp_extract("_metadata.file_name", "[0-9]+", 0).cast("long")
    lines = spark.read.text(input_dir, pathGlobFilter="volume-[0-9]*.gexf")
    return _parse_labelled_edges(lines.withColumn("volume", volume), "volume")


def _render_volume_lines(
    nodes: DataFrame, edges: DataFrame, n_volumes: int, attributes: Sequence[str]
) -> DataFrame:
    """Render (volume, section, pos, line) rows. Even-numbered sections hold the static XML."""
    static_sections = [
        "\n".join(section)
        for section in (
            _render_header(nodes, attributes),
            _NODES_TO_EDGES_LINES,
            _FOOTER_LINES,
        )
    ]
    static_df = nodes.sparkSession.range(n_volumes).select(
        "id", posexplode(lit(static_sections))
    )
    # Deduplicate endpoints per volume so hub nodes do not skew the join.
    endpoints = edges.select(
        "volume", explode(array("source", "target")).alias("node_id")
    )
    endpoints = endpoints.distinct().join(
        nodes.select("node_id", _render_node(attributes).alias("line")), "node_id"
    )
    return (
        static_df.select("id", 2 * col("pos"), lit(0), "col")
        .union(endpoints.select("volume", lit(1), "node_id", "line"))
        .union(edges.select("volume", lit(3), "edge_id", _render_edge()))
        .toDF("volume", "section", "pos", "line")
    )


def _parse_labelled_edges(lines: DataFrame, *extra_keys: str) -> DataFrame:
    edges = _parse_elements(
        lines,
        "edge",
        "_id bigint, _source bigint, _target bigint, _weight double, "
        "attvalues struct<attvalue struct<_value string>>",
    ).withColumn("attvalues", col("attvalues.attvalue._value"))
    edges = edges.toDF(
        "edge_id", "source", "target", "weight", "reactions", *extra_keys
    )
    nodes = _parse_elements(lines, "node", "_id bigint, _label string")
    labelled_edges = skew_lookup_join(
        edges, nodes.toDF("source", "d1", *extra_keys), ["source", *extra_keys]
    )
    labelled_edges = skew_lookup_join(
        labelled_edges, nodes.toDF("target", "d2", *extra_keys), ["target", *extra_keys]
    )
    return labelled_edges.select("d1", "d2", *edges.columns)


def _render_header(nodes: DataFrame, attributes: Sequence[str]) -> list[str]:
    gexf_types = {
        name: _SPARK_TO_GEXF_TYPES.get(dtype, "string") for name, dtype in nodes.dtypes
    }
    attributes_xml = "".join(
        f'<attribute id="n{i}" title={quoteattr(name)} type="{gexf_types[name]}"/>'
        for i, name in enumerate(attributes)
    )
    declarations = (
        [f"{_NODE_ATTRIBUTES_TAG}{attributes_xml}</attributes>"] if attributes else []
    )
    return [*_HEADER_LINES, *declarations, "<nodes>"]


def _render_node(attributes: Sequence[str]) -> Column:
    if not attributes:
        return format_string(_NODE_TEMPLATE, "node_id", escape_xml_attribute("label"))
    escaped_values = (
        escape_xml_attribute(col(name).cast("string")) for name in attributes
    )
    attvalues = (
        concat(lit(f'<attvalue for="n{i}" value="'), value, lit('"/>'))
        for i, value in enumerate(escaped_values)
    )
    attvalues_xml = concat_ws("", *attvalues)
    return format_string(
        _NODE_WITH_VALUES_TEMPLATE,
        "node_id",
        escape_xml_attribute("label"),
        attvalues_xml,
    )


def _render_edge() -> Column:
    reactions = escape_xml_attribute("reactions")
    return format_string(
        _EDGE_TEMPLATE, "edge_id", "source", "target", "weight", reactions
    )


def _parse_elements(lines: DataFrame, tag: str, ddl: str) -> DataFrame:
    """Parse XML elements with the given tag into columns, followed by the other input columns."""
    options = {
        "attributePrefix": "_",
        "ignoreSurroundingSpaces": "false",
        "mode": "FAILFAST",
    }
    element = with_pushdown_barrier(from_xml("value", ddl, options)).alias("element")
    matching_lines = lines.filter(lines.value.startswith(f"<{tag} "))
    other_cols = lines.drop("value").columns
    return matching_lines.select(element, *other_cols).select("element.*", *other_cols)
