"""Hierarchical packing of documents into training sequences of several lengths.

Each document is split into full windows of the largest tier, and the remainder is assigned to the
smallest tier that fits it. Tiers are packed largest first, and the remaining space in a window is
filled with the longest documents from smaller tiers that fit. A document is split further only if
none fits, so no window needs padding. Each task packs its input in bounded pools to avoid shuffling
token ids; only the final, partially filled window of each pool is shuffled and repacked.

Training steps are then assigned across the whole corpus. A step contains sequences of one tier with
similar attention cost, distributed across ranks in snake order to balance the load.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, least, lit, shiftright, when

from signalmine.llm import tasks
from signalmine.llm.tokenizing import Vocabulary
from signalmine.operators.ordering import with_row_number
from signalmine.scratch import materialize

_DOCUMENTS_PER_POOL = 100_000
_TASKS_PER_REPACK = 1024
# A window id stores the packing task's partition id above this many low bits.
_WINDOW_BITS = 36
_PLACEMENT_COLUMNS = ("start", "length", "window", "offset", "tier", "window_tokens")


class PackedCorpus(NamedTuple):
    """The two tables of a packed corpus, with ``window`` as the join key.

    ``pieces``: (doc_id, doc_tokens, ids, start, length, window, offset).
    ``sequences``: (window, sequence_id, tier, n_tokens, attention, step, rank). Sequence ids are
    contiguous in step order, and ``attention`` is the sum of the squared piece lengths.
    """

    pieces: DataFrame
    sequences: DataFrame


class _Piece(NamedTuple):
    length: int
    row: int
    start: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = (256, 512, 1024, 2048),
    n_ranks: int = 8,
    tokens_per_rank: int = 8192,
    pool_tokens: int = 1 << 22,
) -> PackedCorpus:
    """Tokenize and pack (doc_id, text) rows, placing each token in exactly one sequence piece.

    Every sequence has exactly its tier's length, except for about one in the smallest tier per
    thousand input partitions. Each step assigns ``tokens_per_rank`` tokens to each of ``n_ranks``
    ranks, except for the last step of a tier. Which documents share a sequence depends on the
    input partitioning.

    Null or empty text encodes to just the EOS token, and long text spans multiple sequences.
    Duplicate rows and rows with null or duplicate ids are packed independently; length ties are
    broken by input order. Empty input produces no sequences. Other columns are ignored.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or any(tokens_per_rank % tier for tier in tiers):
        raise ValueError("tiers must be positive and divide tokens_per_rank")

    def encode(batches: tasks.Batches) -> tasks.Batches:
        for batch in tasks.split_batches_by_size(
            batches, "text", 2 * tasks.SLICE_BYTES
        ):
            ids = vocabulary.encode(batch["text"])
            n_tokens = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // vocabulary.id_bytes
            )
            columns = [batch["doc_id"], n_tokens, ids, np.zeros_like(n_tokens)]
            yield pa.record_batch(columns, ["doc_id", "doc_tokens", "ids", "start"])

    def pack(batches: tasks.Batches, level: int) -> tasks.Batches:
        window_ids = count((TaskContext.get().partitionId() << _WINDOW_BITS) + level, 2)
        for pool in _iter_pools(batches, pool_tokens * vocabulary.id_bytes):
            yield _pack_pool(pool, tiers, vocabulary.id_bytes, window_ids)

    texts = docs.select("doc_id", tasks.to_utf8_bytes("text").alias("text"))
    schema = f"doc_id {texts.schema[0].dataType.simpleString()}, doc_tokens long, ids binary, "
    schema += ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    packed = tasks.map_batches(texts, lambda batches: pack(encode(batches), 0), schema)
    packed = materialize(packed, "pieces")

    is_full = col("window_tokens") == col("tier")
    repack_group = floor(shiftright("window", _WINDOW_BITS) / _TASKS_PER_REPACK)
    underfilled = (
        packed.filter(~is_full)
        .repartition(repack_group)
        .sortWithinPartitions("window", "offset")
    )
    repacked = materialize(
        tasks.map_batches(underfilled, partial(pack, level=1), schema), "ends"
    )
    pieces = packed.filter(is_full).unionByName(repacked)
    return PackedCorpus(
        pieces.drop("tier", "window_tokens"),
        _assign_steps_and_ranks(pieces, n_ranks, tokens_per_rank),
    )


def _iter_pools(batches: tasks.Batches, pool_bytes: int) -> tasks.Batches:
    buffered, n_bytes, n_rows = [], 0, 0
    for batch in tasks.split_batches_by_size(batches, "ids", pool_bytes):
        buffered.append(batch)
        n_bytes = n_bytes + batch["ids"].nbytes
        n_rows = n_rows + len(batch)
        if n_bytes >= pool_bytes or n_rows >= _DOCUMENTS_PER_POOL:
            yield pa.concat_batches(buffered)
            buffered, n_bytes, n_rows = [], 0, 0
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_pool(
    pool: pa.RecordBatch, tiers: list[int], id_bytes: int, window_ids: Iterator[int]
) -> pa.RecordBatch:
    payloads = pool["ids"].to_pylist()
    doc_offsets = pool["start"].to_pylist()
    rows, ids, placements = [], [], []
    for tier, pieces in _fill_windows(
        [len(payload) // id_bytes for payload in payloads], tiers
    ):
        window_id = next(window_ids)
        offset = 0
        n_tokens = sum(piece.length for piece in pieces)
        for length, row, start in pieces:
            rows.append(row)
            ids.append(payloads[row][start * id_bytes : (start + length) * id_bytes])
            placements.append(
                (doc_offsets[row] + start, length, window_id, offset, tier, n_tokens)
            )
            offset += length
    documents = pool.select(["doc_id", "doc_tokens"]).take(rows)
    return pa.record_batch(
        [
            *documents.columns,
            pa.array(ids, pa.binary()),
            *np.array(placements, np.int64).T,
        ],
        [*documents.column_names, "ids", *_PLACEMENT_COLUMNS],
    )


def _fill_windows(
    lengths: list[int], tiers: list[int]
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield (tier, pieces) for each window. Only the last window can be partially filled."""
    max_tier, pending = tiers[-1], []
    for row, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield max_tier, [_Piece(max_tier, row, start)]
        if remainder:
            pending.append(_Piece(remainder, row, length - remainder))
    pending.sort()

    pending_tokens = sum(piece.length for piece in pending)
    while pending:
        target_index = bisect_left(tiers, pending[-1].length)
        max_fillable_index = bisect_right(tiers, pending_tokens) - 1
        tier = tiers[max(min(target_index, max_fillable_index), 0)]
        capacity, pieces = min(tier, pending_tokens), []
        pending_tokens -= capacity
        while capacity:
            piece = pending.pop(max(bisect_left(pending, (capacity + 1,)) - 1, 0))
            if piece.length > capacity:
                insort(
                    pending,
                    _Piece(piece.length - capacity, piece.row, piece.start + capacity),
                )
                piece = piece._replace(length=capacity)
            pieces.append(piece)
            capacity -= piece.length
        yield tier, pieces


def _assign_steps_and_ranks(
    pieces: DataFrame, n_ranks: int, tokens_per_rank: int
) -> DataFrame:
    length = col("length")
    sequences = pieces.groupBy("window", "tier").agg(
        F.sum(length).alias("n_tokens"), F.sum(length * length).alias("attention")
    )
    order = [desc("tier"), desc("attention"), "window"]
    sequences = with_row_number(sequences, order, "sequence_id")

    step = snake_index = lit(0).cast("long")
    first_sequence = first_step = 0
    for tier, n_sequences in sorted(
        sequences.groupBy("tier").count().collect(), reverse=True
    ):
        per_step = n_ranks * tokens_per_rank // tier
        index = col("sequence_id") - first_sequence
        step = when(
            col("tier") == tier, first_step + floor(index / per_step)
        ).otherwise(step)
        snake_index = when(
            col("tier") == tier, index % per_step % (2 * n_ranks)
        ).otherwise(snake_index)
        first_sequence += n_sequences
        first_step += math.ceil(n_sequences / per_step)
    return sequences.select(
        "window", "sequence_id", "tier", "n_tokens", "attention"
    ).withColumns(
        {"step": step, "rank": least(snake_index, 2 * n_ranks - 1 - snake_index)}
    )
