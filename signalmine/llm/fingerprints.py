"""Weighted SimHash document fingerprints and near-duplicate search (Manku et al., 2007).

Two fingerprints within Hamming distance ``radius`` agree on at least one of ``radius + 1`` blocks.
Each block has a table sorted with that block's bits as the prefix, so candidates form contiguous
runs. Oversized runs are split recursively into child tables over blocks of the remaining bits,
until every run is within the size limit. To avoid duplicates, a pair is emitted only by the first
table in which it shares a run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache, reduce
from itertools import count, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from signalmine.llm import hamming, tasks, vectors
from signalmine.llm.words import WORD_NORMALIZATION_TABLE
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.scratch import materialize, materialize_with_metrics

_MAX_WEIGHTED_WORD_LENGTH = 16
_RUN_KEY = ["table", "key"]


def weighted_simhash(text: Column | str) -> Column:
    """Compute a 64-bit weighted SimHash over the distinct words of ``text``.

    A word's weight grows with the logarithm of its count, and with its length up to 16 bytes.
    Length is a proxy for rarity, so the fingerprint depends only on the text and is valid in any
    corpus. Null texts and texts without words hash to 0, ties produce a 0 bit, and long texts are
    not truncated.
    """

    def compute_fingerprint(data: bytes) -> int:
        terms = Counter(data.translate(WORD_NORMALIZATION_TABLE).split())
        hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))
        lengths = np.fromiter(map(len, terms), np.int64, len(terms)).clip(
            max=_MAX_WEIGHTED_WORD_LENGTH
        )
        counts = np.fromiter(terms.values(), np.int64, len(terms))
        return hamming.majority_bits(hashes, np.rint(lengths * (1 + np.log(counts))))

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, texts.to_pylist()), pa.int64())

    return tasks.apply_kernel(kernel, "long", tasks.to_utf8_bytes(text))


def find_close_pairs(
    df: DataFrame, radius: int = 3, max_run_length: int = 1024
) -> DataFrame:
    """Return (a, b, distance), with a < b, for all fingerprints within Hamming distance ``radius``.

    ``fingerprint`` values are deduplicated, nulls are dropped, and other columns are ignored. Empty
    input produces empty output.
    """

    def emit_pairs(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.align_batches_to_groups(batches, "run"):
            for pairs in _iter_close_pairs(batch, radius):
                yield pa.record_batch(
                    [batch["fingerprint"].take(side) for side in pairs], ["a", "b"]
                )

    tables = _build_sorted_tables(_count_fingerprints(df), radius, max_run_length)
    close_pairs = tasks.map_batches(tables, emit_pairs, "a long, b long")
    return close_pairs.withColumn("distance", bit_count(col("a").bitwiseXOR(col("b"))))


def count_neighbours(
    df: DataFrame, radius: int = 3, max_run_length: int = 1024
) -> DataFrame:
    """Add ``n_neighbours``, the count of other rows with a ``fingerprint`` within ``radius`` bits.

    ``df`` is read twice, so it should be materialized. Rows with the same fingerprint, including
    duplicate rows, are neighbours of each other; a null fingerprint has no neighbours. Pairs are
    counted within tasks and never shuffled. Other columns pass through, except that an existing
    ``n_neighbours`` is replaced. Empty input produces empty output.
    """

    def count_matches(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.align_batches_to_groups(batches, "run"):
            copies = batch["copies"].to_numpy()
            counts = np.zeros(len(batch), np.int64)
            for left, right in _iter_close_pairs(batch, radius):
                counts[left] += copies[right]
                counts[right] += copies[left]
            yield batch.select(["fingerprint"]).append_column("near", counts).filter(
                counts > 0
            )

    fingerprint_counts = _count_fingerprints(df)
    tables = _build_sorted_tables(fingerprint_counts, radius, max_run_length)
    totals = (
        tasks.map_batches(tables, count_matches, "fingerprint long, near long")
        .union(fingerprint_counts.select("fingerprint", col("copies") - 1))
        .groupBy("fingerprint")
        .agg(F.sum("near").alias("near"))
        .filter(col("near") > 0)
    )
    packed = df.select("fingerprint", struct("*").alias("row"))
    totals = materialize(totals, "neighbours")
    joined = skew_lookup_join(packed, totals, ["fingerprint"], "left", load=col("near"))
    row_with_count = col("row").withField("n_neighbours", zeroifnull("near"))
    return joined.select(row_with_count.alias("row")).select("row.*")


class _TableSpec(NamedTuple):
    """A table's sort prefix mask (``front``) and the preceding tables' blocks (``earlier``)."""

    front: int
    earlier: tuple[int, ...]


@cache
def _get_table_spec(table_id: int, radius: int) -> _TableSpec:
    """Return a table's spec. Tables form a tree numbered breadth-first; 0 is the unsorted root."""
    if not table_id:
        return _TableSpec(0, ())
    parent_id, block = divmod(table_id - 1, radius + 1)
    prefix_mask, prior_masks = _get_table_spec(parent_id, radius)
    blocks = hamming.split_bit_mask(hamming.ALL_BITS & ~prefix_mask, radius + 1)
    return _TableSpec(prefix_mask | blocks[block], (*prior_masks, *blocks[:block]))


def _child_tables(table_id: int, radius: int) -> Column:
    """Return (table, mask) for each child table used to split this table's oversized runs."""
    child_ids = range(table_id * (radius + 1) + 1, (table_id + 1) * (radius + 1) + 1)
    entries = (
        f"({child_id}L, {hamming.signed(_get_table_spec(child_id, radius).front)}L)"
        for child_id in child_ids
    )
    return expr(f"array({', '.join(entries)})").cast(
        "array<struct<table long, mask long>>"
    )


def _count_fingerprints(df: DataFrame) -> DataFrame:
    non_null = df.select("fingerprint").dropna()
    return materialize(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("copies")), "distinct"
    )


def _build_sorted_tables(
    fingerprint_counts: DataFrame, radius: int, max_run_length: int
) -> DataFrame:
    """Return sorted (fingerprint, copies, table, key, run) in runs of up to ``max_run_length``."""
    if not 0 <= radius < max_run_length.bit_length():
        raise ValueError(
            "longest_run must be at least 2 ** radius, or a run could not be split"
        )
    pending, table_ids, completed = (
        fingerprint_counts.withColumn("above", lit(0)),
        [0],
        [],
    )
    while table_ids:
        children = map_from_arrays(
            lit(table_ids),
            array(*(_child_tables(table_id, radius) for table_id in table_ids)),
        )
        keyed = pending.select("fingerprint", "copies", inline(children[col("above")]))
        keyed = keyed.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        ).drop("mask")
        oversized_runs, metrics = materialize_with_metrics(
            keyed.groupBy(*_RUN_KEY).count().filter(col("count") > max_run_length),
            "long-runs",
            tables=collect_set("table"),
        )
        flagged = skew_lookup_join(
            keyed, oversized_runs, _RUN_KEY, "left", load=col("count")
        )
        completed.append(flagged.filter(isnull("count")).drop("count"))
        if table_ids := metrics["tables"]:
            pending = flagged.dropna().select(
                "fingerprint", "copies", col("table").alias("above")
            )
            pending = materialize(pending, "crowded")
    entries = reduce(DataFrame.unionByName, completed).withColumn(
        "run", xxhash64(*_RUN_KEY)
    )
    return repartition_across_tasks(entries, "run").sortWithinPartitions(
        "run", *_RUN_KEY, "fingerprint"
    )


def _iter_close_pairs(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of close pairs by increasing row offset. Requires complete runs."""
    values = batch["fingerprint"].to_numpy().view(np.uint64)
    table_ids, table_index = np.unique(batch["table"], return_inverse=True)
    run_ids = np.cumsum(
        vectors.run_start_mask(table_index)
        | vectors.run_start_mask(batch["key"].to_numpy())
    )
    run_end = np.searchsorted(run_ids, run_ids, "right")
    prior_masks = (
        (hamming.ALL_BITS, *_get_table_spec(table_id, radius).earlier)
        for table_id in table_ids.tolist()
    )
    prior_masks = np.array(
        list(zip_longest(*prior_masks, fillvalue=hamming.ALL_BITS)), np.uint64
    )

    left = np.arange(len(values))
    for offset in count(1):
        left = left[left + offset < run_end[left]]
        if not len(left):
            return
        matches = left[np.bitwise_count(values[left] ^ values[left + offset]) <= radius]
        diff_bits = values[matches] ^ values[matches + offset]
        new_matches = matches[
            (diff_bits & prior_masks[:, table_index[matches]]).all(axis=0)
        ]
        if len(new_matches):
            yield new_matches, new_matches + offset
