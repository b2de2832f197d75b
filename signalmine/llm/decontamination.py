"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

On both sides, each sliding window of words is fingerprinted by its minimum-hash k-gram. A shared
window selects the same k-gram on both sides, so joining training and benchmark fingerprints finds
every shared window. An item shorter than a window uses its own length as the window size.

Each fingerprint stores its surrounding words. Both sides independently expand their candidates to
full windows using that context, and the join is against distinct windows only. This avoids a
many-to-many join on phrases common to many documents and items, and item ids are looked up only for
confirmed matches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    md5,
    shiftright,
    size,
    split,
    to_json,
)

from signalmine.functions.arrays import explode_range, collect_sorted_set
from signalmine.llm import ranges, tasks, vectors
from signalmine.llm.tables import ROW_KEY, to_keyed_rows, row_key
from signalmine.llm.words import WORD_NORMALIZATION_TABLE
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize, materialize_with_metrics

_FILTER_BITS_PER_FINGERPRINT = 1024
_LARGEST_FILTER_BITS = 1 << 28
_FINGERPRINT_KEY = ["hash", "window"]
_WINNOWED_SCHEMA = (
    "struct<n_words long, fingerprints "
    "array<struct<hash long, window long, position long, lead long, context binary>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return (doc_id, n_words, hits, n_hit, item_ids, contaminated) for each (doc_id, text) row.

    ``hits`` are the word ranges covered by a match with ``window_size`` consecutive words of a
    benchmark item (item_id, text), or with an entire shorter item. ``item_ids`` lists the matched
    items, sorted as strings. A row is contaminated if it has hits covering at least ``min_percent``
    of its words. Matching ignores case (A-Z), ASCII punctuation and whitespace.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows and rows
    with null or duplicate ids are preserved. Items sharing an id count once, and a null ``item_id``
    is treated as the empty string. An empty benchmark produces no hits, and empty input produces
    empty output. Other columns are ignored.
    """
    rows, hits, phrases = _find_benchmark_matches(docs, benchmark, window_size)
    hits = materialize(hits, "hits")
    scored = _flag_contaminated(rows, hits, min_percent).withColumn(
        "owners", coalesce("owners", array())
    )
    with_item_ids = skew_lookup_join(
        scored, _resolve_item_ids(hits, phrases), ["owners"], "left"
    )
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    return with_item_ids.select(
        "doc_id", "n_words", "hits", "n_hit", item_ids, "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    rows, hits, _ = _find_benchmark_matches(docs, benchmark, window_size)
    flagged = _flag_contaminated(rows, hits, min_percent).filter("contaminated")
    flagged = materialize(flagged.select(*ROW_KEY).distinct(), "contaminated")
    return to_keyed_rows(docs).join(flagged, ROW_KEY, "left_anti").select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Match documents against the benchmark.

    Returns all rows with their ``n_words``, the matches as (row key, hits, owners), and the output
    of :func:`_build_benchmark_phrases`.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    benchmark_fingerprints, metrics = materialize_with_metrics(
        _build_benchmark_fingerprints(benchmark, window_size),
        "test-fingerprints",
        windows=collect_set("window"),
        n=count("*"),
    )
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_fingerprints, metrics["n"])
    )
    windows = sorted(metrics["windows"])

    def winnow(texts: pa.Array) -> pa.Array:
        return _WordBatch(texts).winnow(windows, bit_filter=bit_filter.value)

    winnowed = tasks.apply_kernel(
        winnow, _WINNOWED_SCHEMA, tasks.to_utf8_bytes("text")
    ).alias("winnowed")
    rows = docs.select(*row_key(), "doc_id", winnowed).select(
        *ROW_KEY, "doc_id", "winnowed.*"
    )
    rows = materialize(rows, "training-fingerprints")
    doc_fingerprints = rows.select(*ROW_KEY, inline("fingerprints"))
    candidates = skew_lookup_join(
        doc_fingerprints,
        benchmark_fingerprints.select(*_FINGERPRINT_KEY).distinct(),
        _FINGERPRINT_KEY,
        "left_semi",
    )
    phrases = _build_benchmark_phrases(benchmark_fingerprints)
    matches = skew_lookup_join(
        _expand_to_windows(candidates), phrases.select("phrase", "owners"), ["phrase"]
    )

    running_max_stop = F.max("stop").over(Window.partitionBy(*ROW_KEY).orderBy("start"))
    hits = (
        matches.select(*ROW_KEY, "start", "stop", "owners")
        .distinct()
        .withColumn("hit", ranges.span(col("start"), running_max_stop))
        .groupBy(*ROW_KEY)
        .agg(
            collect_sorted_set("hit").alias("hits"),
            collect_sorted_set("owners").alias("owners"),
        )
        .withColumn("hits", ranges.merged(col("hits")))
    )
    return rows.drop("fingerprints"), hits, phrases


def _flag_contaminated(rows: DataFrame, hits: DataFrame, min_percent: int) -> DataFrame:
    n_hit = col("n_hit")
    return (
        rows.join(hits, ROW_KEY, "left")
        .withColumn("hits", ranges.coalesce_to_empty("hits"))
        .withColumn("n_hit", ranges.total_length("hits"))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def _build_benchmark_phrases(fingerprints: DataFrame) -> DataFrame:
    """Return (phrase, item_ids, owners) per distinct window; ``owners`` is a hash of the ids."""
    phrases = (
        _expand_to_windows(fingerprints)
        .groupBy("phrase")
        .agg(collect_sorted_set("item_id").alias("item_ids"))
    )
    return materialize(
        phrases.withColumn("owners", md5(to_json("item_ids"))), "test-phrases"
    )


def _resolve_item_ids(hits: DataFrame, phrases: DataFrame) -> DataFrame:
    """Build an (owners, item_ids) lookup, resolving each distinct ``owners`` value only once."""
    digests = hits.select("owners").distinct().withColumn("one", explode("owners"))
    item_sets = phrases.select(col("owners").alias("one"), "item_ids").distinct()
    items = skew_lookup_join(digests, item_sets, ["one"]).withColumn(
        "item_id", explode("item_ids")
    )
    lookup = items.groupBy("owners").agg(
        collect_sorted_set("item_id").alias("item_ids")
    )
    return materialize(lookup, "item-lists")


def _build_benchmark_fingerprints(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the benchmark's distinct (item_id, hash, window, position, lead, context) rows."""

    def winnow(texts: pa.Array) -> pa.Array:
        words = _WordBatch(texts)
        item_windows = np.minimum(words.counts, window_size)
        return words.winnow(
            np.unique(item_windows[item_windows > 0]).tolist(), only=item_windows
        )

    winnowed = tasks.apply_kernel(winnow, _WINNOWED_SCHEMA, tasks.to_utf8_bytes("text"))
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    return (
        benchmark.select(item_id, winnowed["fingerprints"].alias("fingerprints"))
        .select("item_id", inline("fingerprints"))
        .distinct()
    )


def _build_bloom_filter(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB over the benchmark fingerprints.

    It drops most training fingerprints before the shuffle and has no false negatives.
    """
    n_words = (
        min(_FILTER_BITS_PER_FINGERPRINT * (n_fingerprints + 1), _LARGEST_FILTER_BITS)
        // 64
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("hash") % 64).cast("int")
    )
    set_bits = (
        fingerprints.groupBy(shiftright("hash", 6) % n_words).agg(bit_or(bit)).toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[set_bits[0].to_numpy()] = set_bits[1].to_numpy()
    return bitset


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints to one row per full window, with ``start``, ``stop`` and ``phrase``."""
    window = col("window").cast("int")
    offset = col("skipped")
    start = col("position") - col("lead") + offset
    phrase = array_join(F.slice("words", offset + 1, window), " ")
    return (
        fingerprints.withColumn("words", split(col("context").cast("string"), " "))
        .withColumn("skipped", explode_range(size("words") - window + 1))
        .withColumns({"start": start, "stop": start + window, "phrase": phrase})
    )


class _WordBatch:
    """A batch of texts tokenised into one flat sequence of words."""

    def __init__(self, texts: pa.Array):
        self.folded = b" ".join([b"", *texts.to_pylist(), b""]).translate(
            WORD_NORMALIZATION_TABLE
        )
        data = np.frombuffer(self.folded, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != ord(" "))) + 1
        self.starts = word_boundaries[::2]
        self.stops = word_boundaries[1::2]
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        self.bounds = np.searchsorted(self.starts, np.append(0, text_ends))
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

        # Hashing a word's length and its first and last eight bytes is enough to find candidates.
        packed = vectors.pack_uint64_windows(data)
        lengths = (self.stops - self.starts).astype(np.uint64)
        unused_bits = 8 * (8 - np.minimum(lengths, 8))
        prefixes = packed[self.starts] >> unused_bits
        suffixes = packed[np.maximum(self.stops - 8, self.starts)] >> unused_bits
        self.hashes = vectors.mix64(prefixes + lengths) + suffixes

    def winnow(
        self,
        windows: Sequence[int],
        only: np.ndarray | None = None,
        bit_filter: np.ndarray | None = None,
    ) -> pa.Array:
        """Fingerprint each text at every size in ``windows``, or just at its size in ``only``."""
        fingerprints: list[list[tuple]] = [[] for _ in self.counts]
        for window in windows:
            ngram_size = (window + 1) // 2
            hashes = vectors.ngram_hashes(self.hashes, ngram_size)
            positions = vectors.sliding_window_argmin(hashes, window - ngram_size + 1)
            text_ids = self.text[: len(positions)]
            is_valid = text_ids == self.text[window - 1 :]
            positions = positions[
                is_valid if only is None else is_valid & (only[text_ids] == window)
            ]
            positions = positions[vectors.run_start_mask(positions)]
            hashes = (vectors.mix64(hashes[positions]) >> 1).view(np.int64)
            if bit_filter is not None:
                in_filter = (
                    bit_filter[(hashes >> 6) % len(bit_filter)] >> (hashes & 63)
                ) & 1 == 1
                positions = positions[in_filter]
                hashes = hashes[in_filter]
            for pos, hash_value, text_id in zip(
                positions.tolist(), hashes.tolist(), self.text[positions]
            ):
                text_start, text_end = self.bounds[text_id : text_id + 2].tolist()
                start = max(text_start, pos + ngram_size - window)
                stop = min(text_end, pos + window)
                context = b" ".join(
                    self.folded[self.starts[start] : self.stops[stop - 1]].split()
                )
                fingerprints[text_id].append(
                    (hash_value, window, pos - text_start, pos - start, context)
                )
        fields = dict.fromkeys(("hash", "window", "position", "lead"), pa.int64())
        list_array = pa.array(
            fingerprints, pa.list_(pa.struct(fields | {"context": pa.binary()}))
        )
        return pa.StructArray.from_arrays(
            [self.counts, list_array], ["n_words", "fingerprints"]
        )
