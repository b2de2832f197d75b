"""Store character models of any size as sharded, sorted hash arrays in the shared folder.

The n-gram hashes of all languages form one sorted array, range-partitioned into shards. Each task
looks up only the n-grams its texts need, which avoids shuffling the texts or broadcasting a model.
On a mounted filesystem, shards are memory-mapped. With other storage, each worker keeps a few
shards in an LRU cache and rereads the rest for each batch of texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from signalmine.llm import shared_files, tasks
from signalmine.llm.kneser_ney import CharacterModel, expand_backoff_ngrams
from signalmine.llm.vectors import concatenated_ranges, mix64
from signalmine.operators.skew import repartition_across_tasks
from signalmine.scratch import new_scratch_path
from signalmine.sources.filesystem import make_dirs

WEIGHTS_PER_SHARD = 1 << 20

_SHARDS_PER_WORKER = 16
_SHARD_COLUMNS = ["hash", "language", "share", "backoff"]


@dataclass(frozen=True)
class ModelShards:
    """Handle to stored models. ``written`` lists which of the ``n_shards`` shards are non-empty."""

    folder: str
    languages: list[str]
    n_shards: int
    written: list[int]

    @classmethod
    def store(cls, weights: DataFrame) -> ModelShards:
        """Write the materialized output of :func:`signalmine.llm.kneser_ney.estimate_weights`."""
        spark = weights.sparkSession
        counts_by_language = dict(weights.groupBy("lang").count().collect())
        languages = sorted(counts_by_language)
        n_shards = math.ceil(sum(counts_by_language.values()) / WEIGHTS_PER_SHARD)
        folder = shared_files.resolve_shared_folder(
            spark, new_scratch_path(spark, "language-models")
        )
        make_dirs(spark, folder)

        def add_shard_ids(batches: tasks.Batches) -> tasks.Batches:
            for batch in batches:
                shard_ids = _assign_shards(_hash_ngrams(batch["gram"]), n_shards)
                yield batch.append_column("shard", pa.array(shard_ids))

        def write_shard(table: pa.Table) -> pa.Table:
            language_ids = pc.index_in(table["lang"], pa.array(languages))
            columns = [
                _hash_ngrams(table["gram"]),
                language_ids,
                table["share"],
                table["backoff"],
            ]
            shard = pa.record_batch(
                list(map(np.asarray, columns)), _SHARD_COLUMNS
            ).sort_by("hash")
            with shared_files.writing(
                f"{folder}/{table['shard'][0].as_py()}.arrow"
            ) as file:
                with pa.ipc.new_file(file, shard.schema) as writer:
                    writer.write_batch(shard)
            return table.select(["shard"])[:1]

        sharded_weights = tasks.map_batches(
            weights, add_shard_ids, f"{weights.schema.toDDL()}, shard long"
        )
        written_shards = (
            repartition_across_tasks(sharded_weights, "shard")
            .groupBy("shard")
            .applyInArrow(write_shard, "shard long")
        )
        return cls(
            folder,
            languages,
            n_shards,
            sorted(row.shard for row in written_shards.collect()),
        )

    def models_for(self, ngrams: np.ndarray) -> list[CharacterModel]:
        """Load the subset of each language's model needed to score ``ngrams``."""
        ngrams = expand_backoff_ngrams(ngrams)
        ngrams = ngrams[np.argsort(mix64(ngrams))]
        hashes, matches = mix64(ngrams), []
        bounds = np.searchsorted(
            _assign_shards(hashes, self.n_shards), np.arange(self.n_shards + 1)
        )
        for shard_id in self.written:
            shard_slice = slice(bounds[shard_id], bounds[shard_id + 1])
            stored_hashes, *columns = _read_shard(f"{self.folder}/{shard_id}.arrow")
            starts = np.searchsorted(stored_hashes, hashes[shard_slice])
            n_rows = (
                np.searchsorted(stored_hashes, hashes[shard_slice], "right") - starts
            )
            row_indices = concatenated_ranges(starts, n_rows)
            matches.append(
                [
                    np.repeat(ngrams[shard_slice], n_rows),
                    *(column[row_indices] for column in columns),
                ]
            )

        ngrams, language_ids, shares, backoffs = map(np.concatenate, zip(*matches))
        ends = np.cumsum(np.bincount(language_ids, minlength=len(self.languages)))
        indices_by_language = np.split(np.argsort(language_ids), ends[:-1])
        return [
            CharacterModel.of_weights(
                ngrams[indices], shares[indices], backoffs[indices]
            )
            for indices in indices_by_language
        ]


def _hash_ngrams(ngrams: pa.Array) -> np.ndarray:
    return mix64(ngrams.to_numpy().view(np.uint64))


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


@lru_cache(maxsize=_SHARDS_PER_WORKER)
def _read_shard(path: str) -> list[np.ndarray]:
    shard = pa.ipc.open_file(shared_files.read_file_buffer(path)).get_batch(0)
    return [column.to_numpy() for column in shard.columns]
