"""Token ids stored in raw binary shards, with a minimal perfect hash index for lookup by key.

A store is a folder with the following layout; all numbers are little-endian:

``tokens/<shard>.bin``  raw token ids, in ascending ``doc_id`` order across the sorted file names
``index/<part>.mph``    key count (8 bytes), pilots (4 bytes each), then a ``SLOT_DTYPE`` per key
``shards``, ``keys``    Parquet tables of each shard's offset in the corpus and of the stored keys
``store.json``          token id width and number of index partitions; written last

The index stores a 64-bit fingerprint instead of each key and uses it to reject unknown keys.
Tasks access the folder through PyArrow, so it must be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from signalmine.llm import perfect_hash, shared_files, tasks, vectors
from signalmine.llm.shared_files import reading, writing
from signalmine.llm.tokenizing import Vocabulary
from signalmine.operators.ordering import with_running_sums
from signalmine.operators.skew import skew_lookup_join, repartition_across_tasks
from signalmine.scratch import materialize, materialize_and_count

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)

_HEADER_BYTES, _PILOT_BYTES = 8, 4
# A shard id is its range partition id shifted left by this many bits, plus a sequence number.
_SHARD_BITS = 20
_TOKENS_PER_READ = 1 << 18
_KEY_HASH_COLUMNS = ("place", "fingerprint")
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A fully written store, keyed by ``doc_id`` and ``occurrence`` (0 unless the id repeats)."""

    folder: str
    id_bytes: int
    n_parts: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store in ``folder``. Fails if the write did not complete."""
        with reading(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return (doc_id, occurrence) for every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def get(self, doc_id: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, using four small reads and no Spark."""
        key = f"{occurrence}" if doc_id is None else f"{occurrence}:{doc_id}"
        hashes = [
            xxh64_intdigest(f"{salt}:{key}".encode(), _SPARK_HASH_SEED)
            for salt in _KEY_HASH_COLUMNS
        ]
        placement_hash, fingerprint = (
            np.array(hashes, np.uint64).view(np.int64).reshape(2, 1)
        )
        _, slots = self._probe(
            placement_hash.item() % self.n_parts, placement_hash, fingerprint
        )
        for _, shard, offset, n_tokens in slots.tolist():
            return self._read(shard, offset, n_tokens)
        return None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, occurrence, start, n_tokens, ids) for each row of ``keys`` in the store.

        ``ids`` are 32-bit integers regardless of their stored width, and ``start`` is the document's
        token offset in the corpus. If ``keys`` has no ``occurrence`` column, the first document for
        each id is returned. Each distinct key is looked up and read only once.
        """
        occurrence = col("occurrence") if "occurrence" in keys.columns else lit(0)
        key_counts = keys.groupBy(
            "doc_id", occurrence.cast("long").alias("occurrence")
        ).count()
        passthrough_cols = key_counts.columns
        passthrough_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in key_counts.dtypes
        )

        def lookup_locations(batches: tasks.Batches) -> tasks.Batches:
            for part, batch in _iter_key_groups(batches, "part"):
                matches, slots = self._probe(
                    part, *(batch[name].to_numpy() for name in _KEY_HASH_COLUMNS)
                )
                locations = [
                    slots[name].astype(np.int64) for name in SLOT_DTYPE.names[1:]
                ]
                columns = [
                    *batch.select(passthrough_cols).take(matches).columns,
                    *locations,
                ]
                yield pa.record_batch(
                    columns, [*passthrough_cols, *SLOT_DTYPE.names[1:]]
                )

        def read_tokens(batches: tasks.Batches) -> tasks.Batches:
            for shard, shard_batch in _iter_key_groups(batches, "shard"):
                for _, batch in _iter_key_groups(iter([shard_batch]), "stretch"):
                    starts = batch["offset"].to_numpy()
                    stops = starts + batch["n_tokens"].to_numpy()
                    data = self._read(shard, starts[0], stops[-1] - starts[0])
                    bounds = (np.stack([starts, stops], axis=1) - starts[0]).tolist()
                    ids = pa.array(
                        [data[a:b].tobytes() for a, b in bounds], pa.binary()
                    )
                    yield batch.select(
                        [*passthrough_cols, "start", "n_tokens"]
                    ).append_column("ids", ids)

        hashed_df = _with_key_hashes(key_counts, self.n_parts)
        locations_df = tasks.map_batches(
            repartition_across_tasks(hashed_df, "part").sortWithinPartitions("part"),
            lookup_locations,
            f"{passthrough_ddl}, shard long, offset long, n_tokens long",
        )
        shards = keys.sparkSession.read.parquet(f"{self.folder}/shards")
        read_ranges_df = locations_df.join(
            shards.select("shard", "first_token"), "shard"
        ).withColumns(
            {
                "start": col("first_token") + col("offset"),
                "stretch": floor(col("offset") / _TOKENS_PER_READ),
            }
        )
        tokens_df = tasks.map_batches(
            repartition_across_tasks(
                read_ranges_df, "shard", "stretch"
            ).sortWithinPartitions("shard", "offset"),
            read_tokens,
            f"{passthrough_ddl}, start long, n_tokens long, ids binary",
        )
        request_number = explode(sequence(lit(1), "count"))
        return tokens_df.withColumn("count", request_number).drop("count")

    def _probe(
        self, part: int, placement_hash: np.ndarray, fingerprint: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return the matches' input positions and slots."""
        with reading(_index_path(self.folder, part)) as file:
            n_keys = int.from_bytes(file.read_at(_HEADER_BYTES, 0), "little")
            if not n_keys:
                return np.empty(0, np.int64), np.empty(0, SLOT_DTYPE)
            hash1 = placement_hash.view(np.uint64)
            hash2 = fingerprint.view(np.uint64)
            buckets = perfect_hash.compute_buckets(hash1, n_keys)
            pilots = _read_records(file, _HEADER_BYTES, np.dtype("<i4"), buckets)
            slots_offset = _HEADER_BYTES + _PILOT_BYTES * perfect_hash.bucket_count(
                n_keys
            )
            slot_indexes = perfect_hash.compute_slots(hash1, hash2, pilots, n_keys)
            slots = _read_records(file, slots_offset, SLOT_DTYPE, slot_indexes)
        matches = np.flatnonzero(slots["fingerprint"] == fingerprint)
        return matches, slots[matches]

    def _read(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        with reading(_shard_path(self.folder, shard)) as file:
            data = file.read_at(n_tokens * self.id_bytes, offset * self.id_bytes)
        if len(data) < n_tokens * self.id_bytes:
            raise OSError(
                f"{_shard_path(self.folder, shard)} is shorter than its index says"
            )
        return np.frombuffer(data, f"<u{self.id_bytes}").astype("<u4")


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    shard_tokens: int = 1 << 28,
    keys_per_part: int = 1 << 15,
) -> TokenStore:
    """Tokenize each (doc_id, text) row and write it to ``folder``, which must be new or empty.

    The path is resolved as for any Spark writer, and the call fails fast if tasks cannot access it.
    Shards roll over soon after reaching ``shard_tokens``, always at a document boundary. Files are
    written atomically, and a retried task writes identical bytes.

    A null or empty text is stored as just the end token, and long texts are not truncated. Document
    ids are integers or strings, with nulls sorted last. Rows with duplicate ids are all stored,
    ordered by text hash and distinguished by ``occurrence``. Empty input produces an empty store.
    Other columns are ignored.
    """
    if not 0 < shard_tokens <= 1 << 31:
        raise ValueError("shard_tokens must be between 1 and 2**31")
    folder = shared_files.resolve_shared_folder(docs.sparkSession, folder)
    file_system, path = shared_files.locate(folder)
    if file_system.get_file_info(FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    for name in ("tokens", "index"):
        file_system.create_dir(f"{path}/{name}")

    locations_df = _write_shards(docs, vocabulary, folder, shard_tokens)
    locations_df, n_docs = materialize_and_count(locations_df, "token-directory")
    shard_sizes = locations_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs")
    )
    running_totals = with_running_sums(
        shard_sizes, ["shard"], tokens=col("n_tokens"), docs=col("n_docs")
    )
    running_totals.select(
        *shard_sizes.columns,
        (col("tokens") - col("n_tokens")).alias("first_token"),
        (col("docs") - col("n_docs")).alias("first_doc"),
    ).write.parquet(f"{folder}/shards")

    entries = _with_occurrence(
        locations_df, docs.sparkSession.read.parquet(f"{folder}/shards")
    )
    entries.select("doc_id", "occurrence").write.parquet(f"{folder}/keys")
    metadata = {
        "id_bytes": vocabulary.id_bytes,
        "n_parts": max(1, math.ceil(n_docs / keys_per_part)),
    }
    _write_index(entries, folder, metadata["n_parts"])
    with writing(f"{folder}/store.json") as file:
        file.write(json.dumps(metadata).encode())
    return TokenStore.open(folder)


def _write_shards(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shard_tokens: int
) -> DataFrame:
    """Return (doc_id, shard, row, offset, n_tokens). Evaluating the result writes the shards."""

    def write_partition(batches: tasks.Batches) -> tasks.Batches:
        batches = tasks.split_batches_by_size(
            batches, "text", min(2 * tasks.SLICE_BYTES, shard_tokens)
        )
        for shard, first_batch in zip(
            count(TaskContext.get().partitionId() << _SHARD_BITS), batches
        ):
            n_rows = n_tokens = 0
            with writing(_shard_path(folder, shard)) as file:
                for batch in chain([first_batch], batches):
                    ids, offsets = tasks.flatten_binary_array(
                        vocabulary.encode(batch["text"])
                    )
                    file.write(ids)
                    offsets = n_tokens + offsets // vocabulary.id_bytes
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            "shard": np.full(len(batch), shard),
                            "row": n_rows + np.arange(len(batch)),
                            "offset": offsets[:-1],
                            "n_tokens": np.diff(offsets),
                        }
                    )
                    n_rows, n_tokens = n_rows + len(batch), offsets[-1]
                    if n_tokens >= shard_tokens:
                        break

    texts = docs.select("doc_id", tasks.to_utf8_bytes("text").alias("text"))
    # Sorting by source partition lets a long run of identical rows span several range partitions.
    tiebreakers = {"text_hash": xxhash64("text"), "source": spark_partition_id()}
    sorted_df = (
        texts.withColumns(tiebreakers)
        .orderBy(asc_nulls_last("doc_id"), *tiebreakers)
        .drop(*tiebreakers)
    )
    schema = (
        f"doc_id {texts.dtypes[0][1]}, shard long, row long, offset long, n_tokens long"
    )
    return tasks.map_batches(sorted_df, write_partition, schema)


def _with_occurrence(locations_df: DataFrame, shards: DataFrame) -> DataFrame:
    """Number the documents for each id. Their positions are contiguous, so no window is needed."""
    entries = locations_df.join(
        shards.select("shard", "first_doc"), "shard"
    ).withColumns({"key": struct("doc_id"), "position": col("first_doc") + col("row")})
    key_stats = entries.groupBy("key").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(key_stats.filter(col("n") > 1), "repeated-keys")
    joined_df = skew_lookup_join(
        entries, duplicate_keys, ["key"], "left", load=col("n")
    )
    occurrence = zeroifnull(col("position") - col("first")).alias("occurrence")
    return joined_df.select("doc_id", occurrence, *SLOT_DTYPE.names[1:])


def _with_key_hashes(keys: DataFrame, n_parts: int) -> DataFrame:
    def hash_key(salt: str) -> Column:
        key_cols = (col(name).cast("string") for name in ("occurrence", "doc_id"))
        return xxhash64(concat_ws(":", lit(salt), *key_cols))

    hashed_df = keys.withColumns({name: hash_key(name) for name in _KEY_HASH_COLUMNS})
    return hashed_df.withColumn("part", pmod("place", lit(n_parts)))


def _write_index(entries: DataFrame, folder: str, n_parts: int) -> None:
    def write_partition(batches: tasks.Batches) -> tasks.Batches:
        for part, batch in _iter_key_groups(
            tasks.align_batches_to_groups(batches, "part"), "part"
        ):
            batch = batch.drop_null()
            with writing(_index_path(folder, part)) as file:
                file.write(len(batch).to_bytes(_HEADER_BYTES, "little"))
                if len(batch):
                    file.write(_serialize_index(batch))
            yield pa.record_batch({"part": [part]})

    # Add a placeholder row per index partition so its file is written even if it has no keys.
    placeholders = entries.sparkSession.range(n_parts).toDF("part")
    hashed_df = _with_key_hashes(entries, n_parts).select(
        "part", "place", *SLOT_DTYPE.names
    )
    hashed_df = repartition_across_tasks(
        hashed_df.unionByName(placeholders, allowMissingColumns=True), "part"
    )
    parts = tasks.map_batches(
        hashed_df.sortWithinPartitions("part", *_KEY_HASH_COLUMNS),
        write_partition,
        "part long",
    )
    parts.write.format("noop").mode("append").save()


def _serialize_index(entries: pa.RecordBatch) -> bytes:
    hash1, hash2 = (
        entries[name].to_numpy().view(np.uint64) for name in _KEY_HASH_COLUMNS
    )
    pilots = perfect_hash.find_pilots(hash1, hash2)
    key_pilots = pilots[perfect_hash.compute_buckets(hash1, len(entries))]
    slot_indexes = perfect_hash.compute_slots(hash1, hash2, key_pilots, len(entries))
    slots = np.empty(len(entries), SLOT_DTYPE)
    for name in SLOT_DTYPE.names:
        slots[name][slot_indexes] = entries[name].to_numpy()
    return pilots.tobytes() + slots.tobytes()


def _iter_key_groups(
    batches: tasks.Batches, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(vectors.run_start_mask(keys)), len(keys)]
        ):
            yield int(keys[start]), batch[start:stop]


def _read_records(
    file: pa.NativeFile, offset: int, dtype: np.dtype, indexes: np.ndarray
) -> np.ndarray:
    """Read the records at ``indexes`` from the table at byte ``offset`` in a single range read."""
    first = int(indexes.min())
    last = int(indexes.max())
    data = file.read_at(
        (last - first + 1) * dtype.itemsize, offset + first * dtype.itemsize
    )
    return np.frombuffer(data, dtype)[indexes - first]


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens/{shard:013x}.bin"


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index/{part:08d}.mph"
