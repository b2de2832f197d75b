"""Encode texts as raw little-endian token ids using a ``tokenizers`` file.

Most words in a corpus are repeats, so texts are split at word boundaries and each worker encodes
a distinct chunk only once. This is safe for tokenizers that pre-tokenize into words, since their
tokens never cross those boundaries. If splitting changes the token ids of a probe text, texts are
encoded whole instead.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from signalmine.llm import tasks
from signalmine.llm.word_cache import WordCache

_CHUNKS_PER_CALL = 512
_WORD_SEPARATOR = b" ~"
_PROBE_TEXT = (
    "It's 12,345  café tables, \n in the U.S. ... isn't it?\n\nYes.\na.com \t".encode()
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer. Each token id takes ``id_bytes`` bytes: 2 if all ids fit, otherwise 4.

    Special tokens that appear literally in a text map to their ids, as in the ``tokenizers``
    library. With ``specials_as_text`` they are encoded as plain text, so documents cannot inject them.
    """

    definition: Broadcast
    end_id: int
    id_bytes: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> Vocabulary:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_bytes = 2 if max_id < 1 << 16 else 4
        return cls(
            spark.sparkContext.broadcast(definition), end_id, id_bytes, specials_as_text
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as token ids and append ``end_id``."""
        ids = _get_encoder(
            self.definition.value, self.id_bytes, self.specials_as_text
        ).encode(texts)
        return pc.binary_join_element_wise(
            ids, self.end_id.to_bytes(self.id_bytes, "little"), b""
        )


def ids_crc32(ids: Column, id_bytes: int) -> Column:
    """Compute the CRC-32 of raw token ids as 32-bit integers, regardless of their stored width."""

    def compute_checksums(payloads: pa.Array) -> pa.Array:
        data, offsets = tasks.flatten_binary_array(payloads)
        ids_u32 = data.view(f"<u{id_bytes}").astype("<u4")
        bounds = (offsets // id_bytes).tolist()
        return pa.array(
            [zlib.crc32(ids_u32[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64()
        )

    return tasks.apply_kernel(compute_checksums, "long", ids)


class _Encoder:
    def __init__(self, definition: str, id_bytes: int, specials_as_text: bool):
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenizer.encode_special_tokens = specials_as_text
        self.id_bytes = id_bytes
        self.remembered = WordCache()
        self.marker_ids = self.tokenizer.encode(
            _WORD_SEPARATOR.decode(), add_special_tokens=False
        ).ids
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = (
            "".join(f"a {token} b{token}\n{token}." for token in added_tokens).encode()
            + _PROBE_TEXT
        )
        self.cuts_words = self._by_chunk(pa.array([probe])).to_pylist() == self._whole(
            [probe]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.cuts_words:
            return self._by_chunk(texts)
        return pa.array(self._whole(texts.to_pylist()), pa.binary())

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        packed_ids = np.fromiter(
            chain.from_iterable(ids), f"<u{self.id_bytes}"
        ).tobytes()
        bounds = (self.id_bytes * np.cumsum([0, *map(len, ids)])).tolist()
        return [packed_ids[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def _by_chunk(self, texts: pa.Array) -> pa.Array:
        data, offsets = tasks.flatten_binary_array(texts)
        previous, current = data[1:-1], data[2:]
        # Visible ASCII and two-byte characters from U+00C0 up are never whitespace.
        after_text = ((previous > ord(" ")) & (previous < 0x7F)) | (data[:-2] >= 0xC3)
        after_letter = (previous >= ord("a")) & (previous <= ord("z"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = after_text & (
            (current == ord(" ")) | (current == ord("\n"))
        )
        is_boundary[2:-1] |= after_letter & (
            (current == ord(".")) | (current == ord(","))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = tasks.build_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = tasks.flatten_binary_array(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return tasks.build_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, tokenizing only the cache misses."""
        ids = self.remembered.get(chunks)
        if not ids.null_count:
            return ids
        cache_misses = chunks.filter(ids.is_null())
        new_ids = pa.array(
            self._each_alone(cache_misses.to_numpy(False).tolist()), pa.binary()
        )
        self.remembered.add(cache_misses, new_ids)
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _each_alone(self, chunks: list[bytes]) -> list[bytes]:
        ids_by_chunk = {}
        for filter_fn, encode_fn in (
            (filter, self._in_one_text),
            (filterfalse, self._whole),
        ):
            for batch in batched(
                filter_fn(_is_standalone_word, chunks), _CHUNKS_PER_CALL
            ):
                ids_by_chunk.update(zip(batch, encode_fn(batch)))
        return [ids_by_chunk[chunk] for chunk in chunks]

    def _in_one_text(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode like :meth:`_whole`, joining words with a separator to avoid per-text overhead."""
        (packed_ids,) = self._whole([_WORD_SEPARATOR.join([*words, b""])])
        separators = np.flatnonzero(
            np.isin(np.frombuffer(packed_ids, f"<u{self.id_bytes}"), self.marker_ids)
        )
        if len(self.marker_ids) != 1 or len(separators) != len(words):
            return self._whole(words)
        stops = (self.id_bytes * separators).tolist()
        starts = [0, *(stop + self.id_bytes for stop in stops)]
        return [packed_ids[start:stop] for start, stop in zip(starts, stops)]


def _is_standalone_word(chunk: bytes) -> bool:
    """Return whether the chunk keeps its boundaries when placed between two separators."""
    ends_in_text = ord(" ") < chunk[-1] < ord("~") or chunk[-2:-1] >= b"\xc3"
    return ends_in_text and chunk[0] in b" \n"


_get_encoder = lru_cache(maxsize=1)(_Encoder)
