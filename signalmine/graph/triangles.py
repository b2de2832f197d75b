"""Triangle enumeration: sets of three drugs in which every pair has a signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize

_WHOLE_NETWORK_KEY = ""


def find_signal_triangles(signals: DataFrame) -> DataFrame:
    """Return triangles (drug_a, drug_b, drug_c, min_weight, n_shared) from materialized signals.

    ``n_shared`` counts the reactions shared by all three pairs, that is, the single-reaction layers
    of the network that also contain the triangle. Each edge is oriented towards its higher-degree
    endpoint, which bounds out-degree by ``sqrt(2 * edges)`` regardless of in-degree. Triangles are
    then found by intersecting the adjacency lists of each edge's endpoints.
    """
    layers = array(lit(_WHOLE_NETWORK_KEY), concat(lit("reac:"), "reac"))
    edges = (
        signals.withColumn("layer", explode(layers))
        .groupBy("layer", "d1", "d2")
        .agg(F.max("eb05").alias("weight"))
    )
    is_whole_network = col("layer") == _WHOLE_NETWORK_KEY
    endpoints = edges.filter(is_whole_network).select(
        explode(array("d1", "d2")).alias("drug")
    )
    degrees = materialize(endpoints.groupBy("drug").count(), "degrees")
    for drug_col in ("d1", "d2"):
        degree_col = f"{drug_col}_degree"
        edges = skew_lookup_join(
            edges, degrees.toDF(drug_col, degree_col), [drug_col], load=col(degree_col)
        )

    first, second = (
        struct(
            col(f"{drug_col}_degree").alias("degree"),
            col(drug_col).alias("drug"),
            "weight",
        )
        for drug_col in ("d1", "d2")
    )
    targets = sort_array(collect_list(greatest(first, second))).alias("targets")
    adjacency_lists = edges.groupBy(
        "layer", least(first, second)["drug"].alias("low")
    ).agg(targets)
    adjacency_lists = materialize(adjacency_lists, "pointers")

    # A target can only point to later targets, so each arc carries just that slice into the join.
    n_remaining = size("targets") - col("place") - 1
    arcs = adjacency_lists.select("*", posexplode("targets").alias("place", "target"))
    arcs = arcs.filter(n_remaining > 0).select(
        "layer",
        "low",
        col("target.drug").alias("middle"),
        "target.weight",
        _weights_by_drug(F.slice("targets", col("place") + 2, n_remaining)).alias(
            "from_low"
        ),
    )
    adjacency_maps = adjacency_lists.withColumn(
        "targets", _weights_by_drug(col("targets"))
    )
    common_neighbours = array_intersect(map_keys("from_low"), map_keys("from_middle"))
    triangles = skew_lookup_join(
        arcs, adjacency_maps.toDF("layer", "middle", "from_middle"), ["layer", "middle"]
    ).withColumn("high", explode(common_neighbours))

    drugs = sort_array(array("low", "middle", "high"))
    min_weight = least(
        "weight",
        *(col(map_col)[col("high")] for map_col in ("from_low", "from_middle")),
    )
    return triangles.groupBy(
        *(drugs[i].alias(f"drug_{suffix}") for i, suffix in enumerate("abc"))
    ).agg(
        F.max(when(is_whole_network, min_weight)).alias("min_weight"),
        count_if(~is_whole_network).alias("n_shared"),
    )


def _weights_by_drug(targets: Column) -> Column:
    return map_from_arrays(targets["drug"], targets["weight"])
