"""All-strata and unstratified expected counts, for comparison with the screen's baseline.

The screen sums only over the strata in which a triple occurs, which underestimates the count
expected under independence. The full sum needs every stratum that contains all three items, even
in different reports.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
)

from signalmine.operators.counts import CELLS_PER_REPORT, stratum_key
from signalmine.operators.direct_counts import count_totals
from signalmine.operators.ordering import with_row_number
from signalmine.operators.scoring import min_support
from signalmine.operators.skew import skew_lookup_join
from signalmine.schemas import TOTALS, TRIPLE_COLUMNS
from signalmine.scratch import materialize, materialize_and_count
from signalmine.session import get_shuffle_partitions
from signalmine.settings import Scoring

# A task holds about this many triples, and a few times as many marginal counts.
ROWS_PER_TILE = 1_000_000
_MARGINALS_PER_TRIPLE = 3
# Triples are replicated to each block of strata, so limit the blocks created only for parallelism.
_MIN_PARALLEL_BLOCKS = 8
_MAX_PRODUCTS_IN_MEMORY = 500_000
# Relative costs: a binary search vs. scanning one entry, and a gathered product vs. one in a matmul.
_SEARCH_COST, _GATHER_COST = 8, 64

_ID_COLUMNS = [f"{item}_id" for item in TRIPLE_COLUMNS]


def all_strata_baseline(
    baskets: DataFrame, min_count: int = Scoring.min_support
) -> DataFrame:
    """Return totals that reach ``min_count``, with ``expected_all`` and ``expected_crude``.

    Expects materialized baskets.
    """
    keyed = baskets.withColumn("stratum", stratum_key(baskets))
    items = keyed.select("*", posexplode(array("drug_names", "codes"))).select(
        "isr",
        "stratum",
        (col("pos") == 0).alias("is_drug"),
        explode("col").alias("item"),
    )
    # A report in several strata adds support in each, but counts once in the unstratified total.
    n_reports = count_distinct("isr").alias("count")
    vocabulary = items.groupBy("is_drug", "item").agg(
        n_reports, count("*").alias("support")
    )
    vocabulary = vocabulary.filter(col("support") >= min_count).drop("support")
    # The generated ids are nondeterministic, so materialize them to keep them stable.
    vocabulary = materialize(
        vocabulary.withColumn("id", monotonically_increasing_id()), "items"
    )

    triples = min_support(count_totals(baskets, min_support=min_count), min_count)
    triples = materialize(triples, "totals")
    for item in TRIPLE_COLUMNS:
        item_ids = vocabulary.filter(col("is_drug") == (item != "reac")).drop("is_drug")
        item_ids = item_ids.toDF(item, f"n_{item}", f"{item}_id")
        triples = skew_lookup_join(
            triples, item_ids, [item], load=col(f"n_{item}") * CELLS_PER_REPORT
        )
    item_counts = [
        struct(col(f"n_{x}").alias("n"), col(f"{x}_id").alias("id"))
        for x in TRIPLE_COLUMNS
    ]
    triples = triples.withColumn("rarest", least(*item_counts)["id"])
    triples = with_row_number(triples, ["rarest", *_ID_COLUMNS], "position")

    item_ids = skew_lookup_join(
        items, vocabulary, ["is_drug", "item"], load=col("count")
    )
    sizes = keyed.groupBy("stratum").agg(count("*").alias("size"))
    sizes = materialize(
        sizes.withColumn("number", monotonically_increasing_id()), "strata"
    )
    counts = skew_lookup_join(
        item_ids.groupBy("stratum", "id").count(), sizes, ["stratum"], load=col("size")
    )
    # Scale the counts so that the product of three factors is a * b * r / N^2.
    factor = (col("count") / F.pow("size", 2 / 3)).alias("factor")
    factors = counts.select(col("number").alias("stratum"), "id", factor)
    factors, n_factors = materialize_and_count(factors, "factors")

    sums = _sum_over_strata(*_replicate_to_tiles(triples, factors, n_factors))
    marginal_product = col("n_d1").cast("double") * col("n_d2") * col("n_reac")
    return triples.join(sums, _ID_COLUMNS).select(
        *TOTALS.columns,
        greatest("sum", "expected").alias("expected_all"),
        (marginal_product / F.pow(baskets.agg(n_reports).scalar(), 2)).alias(
            "expected_crude"
        ),
    )


def _replicate_to_tiles(
    triples: DataFrame, marginals: DataFrame, n_marginals: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate the triples and marginals to every ``tile`` that needs them.

    A tile pairs a block of strata with a chunk of triples, which are sorted by their rarest item.
    A triple is copied to the blocks that contain all three of its items. A marginal is copied to a
    tile only if its item occurs in one of the tile's triples and its stratum contains the rarest
    item of one of them.
    """
    n_blocks = max(
        math.ceil(n_marginals / (ROWS_PER_TILE * _MARGINALS_PER_TRIPLE)),
        min(get_shuffle_partitions(triples.sparkSession), _MIN_PARALLEL_BLOCKS),
    )
    marginals = marginals.withColumn("block", pmod(F.hash("stratum"), n_blocks))
    item_blocks = marginals.select("id", "block").distinct().groupBy("id")
    item_blocks = materialize(item_blocks.agg(collect_list("block").alias("at")), "ids")
    for name in _ID_COLUMNS:
        triples = skew_lookup_join(
            triples, item_blocks.toDF(name, f"{name}_in"), [name]
        )
    shared_blocks = reduce(array_intersect, (f"{name}_in" for name in _ID_COLUMNS))
    tile = (floor(col("position") / ROWS_PER_TILE) * n_blocks + col("block")).alias(
        "tile"
    )
    tiled_triples = triples.withColumn("block", explode(shared_blocks)).select(
        *_ID_COLUMNS, "rarest", "block", tile
    )
    tiled_triples = materialize(tiled_triples, "tiled-triples")

    def build_tile_lookup(*id_columns: str) -> DataFrame:
        item_tiles = tiled_triples.select(
            explode(array(*id_columns)).alias("id"), "block", "tile"
        ).distinct()
        lookup = item_tiles.groupBy("id", "block").agg(
            collect_list("tile").alias("tiles")
        )
        return materialize(lookup, "tiles-by-item")

    stratum_tiles = marginals.join(build_tile_lookup("rarest"), ["id", "block"])
    stratum_tiles = stratum_tiles.select(
        "stratum", explode("tiles").alias("tile")
    ).distinct()
    stratum_tiles = stratum_tiles.groupBy("stratum").agg(
        collect_list("tile").alias("walkers")
    )
    stratum_tiles = materialize(stratum_tiles, "walked-strata")
    joined = skew_lookup_join(marginals, stratum_tiles, ["stratum"]).join(
        build_tile_lookup(*_ID_COLUMNS), ["id", "block"]
    )
    target_tile = explode(array_intersect("tiles", "walkers")).alias("tile")
    return tiled_triples.select(*_ID_COLUMNS, "tile"), joined.select(
        "stratum", "id", "factor", target_tile
    )


def _sum_over_strata(triples: DataFrame, marginals: DataFrame) -> DataFrame:
    """Compute each triple's ``sum`` over strata of the product of its three item factors.

    This is a sparse tensor product, computed tile by tile because joins would shuffle one row per
    triple and stratum. Triples with the same rarest item share a single pass over that item's
    strata, which yields a small dense matrix of their other items.
    """
    n_tasks = get_shuffle_partitions(triples.sparkSession)

    def compute_tile_sums(
        triples_pdf: pd.DataFrame, marginals_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        items = marginals_pdf["id"].value_counts().index
        stratum_idx = pd.factorize(marginals_pdf["stratum"])[0]
        entry_keys = stratum_idx * len(items) + items.get_indexer(marginals_pdf["id"])
        # Sort entries by stratum, then by descending item frequency.
        order = np.argsort(entry_keys)
        entry_keys, factors = (
            entry_keys[order],
            marginals_pdf["factor"].to_numpy()[order],
        )
        item_idx = entry_keys - stratum_idx[order] * len(items)
        stratum_starts = np.searchsorted(entry_keys, entry_keys - item_idx)
        positions_by_item = np.split(
            np.argsort(item_idx, kind="stable"), np.cumsum(np.bincount(item_idx))
        )
        item_to_column = np.full(len(items), -1)

        def build_factor_matrix(
            positions: np.ndarray, required_items: np.ndarray
        ) -> np.ndarray:
            """Build a matrix with a row per entry's stratum and a column per required item.

            The required items must precede the entry's own item in frequency order.
            """
            # The extra last column absorbs writes for items that are not required.
            dense = np.zeros((len(positions), len(required_items) + 1))
            n_preceding = positions - stratum_starts[positions]
            use_search = n_preceding > _SEARCH_COST * len(required_items)
            search_keys = (entry_keys[positions] - item_idx[positions])[
                use_search, None
            ] + required_items
            search_idx = np.searchsorted(entry_keys, search_keys)
            dense[use_search, :-1] = factors[search_idx] * (
                entry_keys[search_idx] == search_keys
            )
            n_preceding[use_search] = 0
            row_idx = np.repeat(np.arange(len(positions)), n_preceding)
            scan_idx = np.repeat(
                positions - np.cumsum(n_preceding), n_preceding
            ) + np.arange(row_idx.size)
            dense[row_idx, item_to_column[item_idx[scan_idx]]] = factors[scan_idx]
            return dense

        def sum_factor_products(rarest: int, item_pairs: np.ndarray) -> np.ndarray:
            required_items = np.unique(item_pairs)
            item_to_column[required_items] = np.arange(len(required_items))
            first_idx, second_idx = item_to_column[item_pairs].T
            unique_first_idx, row_idx = np.unique(first_idx, return_inverse=True)
            use_matmul = len(unique_first_idx) * len(
                required_items
            ) <= _GATHER_COST * len(item_pairs)
            width = (
                len(required_items)
                if use_matmul
                else max(len(required_items), len(item_pairs))
            )
            batch_size = _MAX_PRODUCTS_IN_MEMORY // width + 1
            total = np.zeros(len(item_pairs))
            for start in range(0, len(positions_by_item[rarest]), batch_size):
                positions = positions_by_item[rarest][start : start + batch_size]
                dense = build_factor_matrix(positions, required_items)
                if use_matmul:
                    total += (
                        (dense.take(unique_first_idx, 1).T * factors[positions]) @ dense
                    )[row_idx, second_idx]
                else:
                    total += factors[positions] @ (
                        dense.take(first_idx, 1) * dense.take(second_idx, 1)
                    )
            item_to_column[required_items] = -1
            return total

        triple_items = items.get_indexer(
            triples_pdf[_ID_COLUMNS].to_numpy().ravel()
        ).reshape(-1, len(_ID_COLUMNS))
        has_all_items = (triple_items >= 0).all(axis=1)
        triple_items = np.sort(triple_items[has_all_items], axis=1)
        sums = np.zeros(len(triple_items))
        rarest_order = np.argsort(triple_items[:, -1])
        rarest_items, group_starts = np.unique(
            triple_items[rarest_order, -1], return_index=True
        )
        for rarest, group_rows in zip(
            rarest_items, np.split(rarest_order, group_starts[1:])
        ):
            sums[group_rows] = sum_factor_products(
                rarest, triple_items[group_rows, :-1]
            )
        return triples_pdf.loc[has_all_items, _ID_COLUMNS].assign(sum=sums)[sums > 0]

    def group_by_tile(df: DataFrame) -> GroupedData:
        keyed = df.withColumn("tile", col("tile").cast("int"))
        return keyed.repartitionById(n_tasks, "tile").groupBy("tile")

    grouped_triples = group_by_tile(triples)
    grouped_marginals = group_by_tile(marginals)
    schema = ", ".join([*(f"{name} long" for name in _ID_COLUMNS), "sum double"])
    partial_sums = grouped_triples.cogroup(grouped_marginals).applyInPandas(
        compute_tile_sums, schema
    )
    return partial_sums.groupBy(*_ID_COLUMNS).agg(F.sum("sum").alias("sum"))
