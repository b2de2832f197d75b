"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* (minimizer) is its n-gram
with the smallest hash. Equal windows have equal anchors, so bucketing by anchor lets each bucket be
sorted independently. Adjacent windows usually share an anchor and are shuffled as one *segment*.

Every window is treated as a duplicate until it is proven unique:

1. Windows whose anchor occurs only once are unique, so their text is never sorted.
2. The remaining windows are split into segments, which are deduplicated and counted.
3. Each bucket's suffixes are sorted. A window is unique if its segment occurs once and it differs
   from both of its neighbours in the suffix array.

Anchors and segments that occur once carry their source location. Results therefore never need to be
joined back to the copies of a frequent passage, and those copies are merged before every shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from signalmine.llm import ranges, tasks, vectors
from signalmine.llm.suffix_sort import sort_suffixes
from signalmine.llm.tables import ROW_KEY, to_keyed_rows
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.scratch import materialize, materialize_and_count

_WINDOWS_PER_BLOCK = 1 << 16
_ORIGIN_SCHEMA = "id_hash long, text_hash long, start int"


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = 1 << 16
) -> DataFrame:
    """Add ``repeats``: the maximal byte ranges of ``text`` that are covered by repeated windows.

    A window is repeated if the same bytes occur at any other position in any row, even an
    overlapping one. All occurrences are marked, and windows never span rows. ``bucket_size`` limits
    the number of suffixes sorted together and does not affect the result.

    All rows are returned. Null, empty and short texts have no repeats, and long texts are not
    truncated. Duplicate rows count as repeats of each other. ``doc_id`` may be null or non-unique.
    Other columns are preserved, but an existing ``repeats`` column is overwritten. Empty input
    produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    rows = to_keyed_rows(docs)
    data = tasks.to_utf8_bytes("row.text")
    n_bytes = zeroifnull(octet_length("row.text"))
    candidate_runs = ranges.gaps(
        ranges.coalesce_to_empty("unique"), n_bytes - min_bytes + 1
    )

    texts = rows.select(*ROW_KEY, lit(0).alias("start"), data.alias("data"))
    unique_anchor_runs = materialize(
        _merge_runs_per_row(_find_unique_anchor_runs(texts, min_bytes)), "lone-anchors"
    )
    passages = (
        rows.join(unique_anchor_runs, ROW_KEY, "left")
        .select(*ROW_KEY, data.alias("data"), candidate_runs.alias("unproven"))
        .select(*ROW_KEY, "data", inline("unproven"))
        .select(*ROW_KEY, "start", _slice_windows(col("start"), col("stop"), min_bytes))
    )
    segments = _split_oversized_buckets(
        _build_segments(passages, min_bytes), min_bytes, bucket_size
    )
    unique_runs = _unique_windows(segments, min_bytes, bucket_size)
    unique_runs = unique_runs.unionByName(
        unique_anchor_runs.select(*ROW_KEY, inline("unique"))
    )
    unique_runs = materialize(_merge_runs_per_row(unique_runs), "unique-windows")

    covered_ranges = transform(
        candidate_runs, lambda run: ranges.span(run.start, run.stop + min_bytes - 1)
    )
    return (
        rows.join(unique_runs, ROW_KEY, "left")
        .select("row", covered_ranges.alias("covered"))
        .select(
            col("row").withField("repeats", ranges.merged(col("covered"))).alias("row")
        )
        .select("row.*")
    )


def remaining_bytes(text: Column | str, repeats: Column | str) -> Column:
    """Return the bytes of ``text`` outside ``repeats``. Multi-byte characters may be split."""
    return tasks.apply_kernel(
        partial(_cut, as_text=False), "binary", tasks.to_utf8_bytes(text), repeats
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, drop_emptied: bool = False
) -> DataFrame:
    """Run :func:`find_repeats` and remove the repeated ranges from ``text``.

    A character split by a range boundary is removed entirely, and null text stays null. If
    ``drop_emptied`` is set, rows whose text consists only of repeats are dropped.
    """
    annotated_docs = find_repeats(docs, min_bytes)
    if drop_emptied:
        n_removed = ranges.total_length("repeats")
        annotated_docs = annotated_docs.filter(
            (n_removed == 0) | (n_removed < octet_length("text"))
        )
    deduped_text = tasks.apply_kernel(
        partial(_cut, as_text=True), "string", tasks.to_utf8_bytes("text"), "repeats"
    )
    return annotated_docs.withColumn("text", when(isnotnull("text"), deduped_text))


def _cut(texts: pa.Array, repeats: pa.Array, as_text: bool) -> pa.Array:
    def remove_spans(text: bytes, spans: list[dict]) -> bytes | str:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        parts = [text[start:stop] for start, stop in zip(starts, stops)]
        if as_text:
            return "".join(part.decode(errors="ignore") for part in parts)
        return b"".join(parts)

    deduped_texts = list(map(remove_spans, texts.to_pylist(), repeats.to_pylist()))
    return pa.array(deduped_texts, pa.string() if as_text else pa.binary())


def _slice_windows(start: Column, stop: Column, min_bytes: int) -> Column:
    """Return the slice of ``data`` covered by the windows starting in ``[start, stop)``."""
    return substring("data", start + 1, stop - start + min_bytes - 1).alias("data")


def _merge_runs_per_row(runs: DataFrame) -> DataFrame:
    """Merge each row's runs of unique windows, returning (row key, unique)."""
    # Each of a row's runs comes from a different task, so map-side aggregation would not help.
    sorted_runs = sort_array(collect_list(struct("start", "stop"))).alias("unique")
    runs_per_row = (
        repartition_across_tasks(runs, *ROW_KEY).groupBy(*ROW_KEY).agg(sorted_runs)
    )
    return runs_per_row.withColumn("unique", ranges.merged(col("unique")))


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. ``lead`` is the anchor's offset in the first window."""

    origin: pa.RecordBatch
    position: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray


def _iter_anchor_runs(batch: pa.RecordBatch, min_bytes: int) -> Iterator[_AnchorRuns]:
    """Yield the anchor runs in a batch of (row key, start, data), one block at a time."""
    data, offsets = tasks.flatten_binary_array(batch["data"])
    anchor_bytes = max(8, min(64, min_bytes // 3))
    for block_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BLOCK):
        words = vectors.pack_uint64_windows(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + min_bytes - 1]
        )[:-7]
        hashes = vectors.ngram_hashes(words, anchor_bytes, covered=8)
        anchors = vectors.sliding_window_argmin(hashes, min_bytes - anchor_bytes + 1)

        bounds = offsets - block_start
        is_run_start = vectors.run_start_mask(anchors)
        is_run_start[bounds[(bounds >= 0) & (bounds < len(anchors))]] = True
        starts = np.flatnonzero(is_run_start)
        row = np.searchsorted(bounds, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), bounds[row + 1] - min_bytes + 1
        )
        row, starts, stops = (values[starts < stops] for values in (row, starts, stops))
        yield _AnchorRuns(
            _resolve_origins(batch, row, starts - bounds[row]),
            position=starts + block_start,
            size=(stops - starts).astype(np.int32),
            lead=(anchors[starts] - starts).astype(np.int32),
            bucket=hashes[anchors[starts]].view(np.int64),
        )


def _resolve_origins(
    batch: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Map offsets within the data of ``rows`` to (row key, start) in the source documents."""
    starts = (batch["start"].to_numpy()[rows] + offsets).astype(np.int32)
    return batch.select(ROW_KEY).take(rows).append_column("start", pa.array(starts))


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _find_unique_anchor_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return (row key, start, stop) for each run of windows whose anchor occurs in no other run."""

    def extract_anchors(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.split_batches_by_size(batches, "data"):
            for runs in _iter_anchor_runs(batch, min_bytes):
                yield _append_columns(runs.origin, size=runs.size, bucket=runs.bucket)

    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start", "size")]
    return (
        tasks.map_batches(
            texts, extract_anchors, f"{_ORIGIN_SCHEMA}, size int, bucket long"
        )
        .groupBy("bucket")
        .agg(count("*").alias("copies"), *location_aggs)
        .filter(col("copies") == 1)
        .select(*ROW_KEY, "start", (col("start") + col("size")).alias("stop"))
    )


def _build_segments(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (row key, start, bucket, lead, data, copies) for the window runs in ``passages``."""

    def extract_segments(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.split_batches_by_size(batches, "data"):
            data = tasks.flatten_binary_array(batch["data"])[0].tobytes()
            for runs in _iter_anchor_runs(batch, min_bytes):
                ends = runs.position + runs.size + min_bytes - 1
                parts = [
                    data[start:end]
                    for start, end in zip(runs.position.tolist(), ends.tolist())
                ]
                # Periodic text yields one segment per period, so deduplicate locally on the worker.
                encoded = pa.array(parts, pa.binary()).dictionary_encode()
                _, first_idx, counts = np.unique(
                    encoded.indices, return_index=True, return_counts=True
                )
                yield _append_columns(
                    runs.origin.take(first_idx),
                    bucket=runs.bucket[first_idx],
                    lead=runs.lead[first_idx],
                    data=encoded.dictionary,
                    copies=counts,
                )

    schema = f"{_ORIGIN_SCHEMA}, bucket long, lead int, data binary, copies long"
    return tasks.map_batches(passages, extract_segments, schema)


def _split_oversized_buckets(
    segments: DataFrame, min_bytes: int, bucket_size: int
) -> DataFrame:
    """Deduplicate segments and rebucket them until no bucket exceeds ``bucket_size`` windows."""
    finalized_dfs = []
    for stride in (math.isqrt(min_bytes), 1):
        segments = materialize(_deduplicate_segments(segments), "segments")
        n_windows = F.sum(octet_length("data") - min_bytes + 1).alias("windows")
        bucket_stats = segments.groupBy("bucket").agg(
            n_windows, count("*").alias("crowd")
        )
        oversized_buckets, n_oversized = materialize_and_count(
            bucket_stats.filter(col("windows") > bucket_size).drop("windows"),
            "crowded-buckets",
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, finalized_dfs, segments)
        flagged = skew_lookup_join(
            segments, oversized_buckets, ["bucket"], "left", load=col("crowd")
        )
        finalized_dfs.append(flagged.filter(isnull("crowd")).drop("crowd"))
        segments = _split_segments(
            flagged.filter(isnotnull("crowd")), stride, min_bytes
        )
    # With a stride of 1, each bucket contains a single distinct window.
    return reduce(DataFrame.unionByName, finalized_dfs, _deduplicate_segments(segments))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment. The origin columns are valid only if ``copies`` is 1."""
    origin_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "start")]
    return segments.groupBy("bucket", "lead", "data").agg(
        F.sum("copies").alias("copies"), *origin_aggs
    )


def _split_segments(segments: DataFrame, stride: int, min_bytes: int) -> DataFrame:
    """Split segments into bands of ``stride`` windows, bucketed by the bytes those windows share.

    Bands are numbered relative to the anchor, so equal windows still map to the same bucket.
    """
    n_windows = octet_length("data") - min_bytes + 1
    anchor_offset = col("lead")
    bands = sequence(
        floor((anchor_offset - n_windows + 1) / stride), floor(anchor_offset / stride)
    )
    last_window = (anchor_offset - col("band") * stride).cast("int")
    start = greatest(last_window - stride + 1, lit(0))
    stop = least(last_window + 1, n_windows)
    shared_bytes = substring("data", last_window + 1, lit(min_bytes - stride + 1))
    return segments.withColumn("band", explode(bands)).select(
        *ROW_KEY,
        (col("start") + start).alias("start"),
        xxhash64("band", shared_bytes).alias("bucket"),
        (anchor_offset - start).alias("lead"),
        _slice_windows(start, stop, min_bytes),
        "copies",
    )


def _unique_windows(segments: DataFrame, min_bytes: int, bucket_size: int) -> DataFrame:
    """Return (row key, start, stop) for each run of unique windows found by suffix sorting."""

    def sort_buckets(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.align_batches_to_groups(batches, "bucket"):
            bucket_starts = np.flatnonzero(
                vectors.run_start_mask(batch["bucket"].to_numpy())
            )
            n_windows = pc.binary_length(batch["data"]).to_numpy() - min_bytes + 1
            bounds = [*bucket_starts.tolist(), len(batch)]
            for chunk in tasks.slice_by_size(
                np.add.reduceat(n_windows, bucket_starts), bucket_size
            ):
                yield _find_unique_window_runs(
                    batch[bounds[chunk.start] : bounds[chunk.stop]], min_bytes
                )

    sorted_segments = repartition_across_tasks(segments, "bucket").sortWithinPartitions(
        "bucket"
    )
    return tasks.map_batches(
        sorted_segments, sort_buckets, f"{_ORIGIN_SCHEMA}, stop int"
    )


def _find_unique_window_runs(
    segments: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    data, offsets = tasks.flatten_binary_array(segments["data"])
    is_singleton = segments["copies"].to_numpy() == 1
    bucket_ids = np.cumsum(vectors.run_start_mask(segments["bucket"].to_numpy())) - 1
    # Skip buckets in which every segment is duplicated, as they cannot contain a unique window.
    n_windows = (np.diff(offsets) - min_bytes + 1) * (
        np.bincount(bucket_ids, is_singleton) > 0
    )[bucket_ids]
    positions = vectors.concatenated_ranges(offsets[:-1], n_windows)

    order, is_tied = sort_suffixes(
        data, positions, np.repeat(bucket_ids, n_windows), min_bytes
    )
    is_unique = np.repeat(is_singleton, n_windows)
    is_unique[order[is_tied]] = is_unique[order[np.flatnonzero(is_tied) - 1]] = False

    unique_positions = positions[is_unique]
    run_starts = np.flatnonzero(
        vectors.run_start_mask(unique_positions - np.arange(len(unique_positions)))
    )
    row = np.searchsorted(offsets, unique_positions[run_starts], "right") - 1
    origin = _resolve_origins(
        segments, row, unique_positions[run_starts] - offsets[row]
    )
    stops = origin["start"].to_numpy() + np.diff(
        run_starts, append=len(unique_positions)
    )
    return _append_columns(origin, stop=stops.astype(np.int32))
