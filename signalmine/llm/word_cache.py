"""Per-worker cache of token ids for short strings, with vectorized batch lookups.

Words and ids are stored contiguously in fixed-size buffers, using a third of the memory of a
dictionary. Candidates are compared byte by byte, so hash collisions never cause a false hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalmine.llm import tasks, vectors

MAX_WORD_BYTES = 32

_BYTES_PER_STRING = 16
_MAX_PROBES = 6


class WordCache:
    """A cache of up to ``capacity`` non-empty words and their token ids, using 48 bytes per word."""

    def __init__(self, capacity: int = 1 << 21):
        self._words = _StringPool(capacity)
        self._ids = _StringPool(capacity)
        # Entry 0 is the empty string and serves as the sentinel for a free slot.
        self._slots = np.zeros(2 * capacity + _MAX_PROBES, np.int32)
        self._size = 1

    def get(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        cached_words = self._words.first(self._size)
        entries = np.zeros(len(words), np.int32)
        pending = np.arange(len(words))
        home_slots = self._home_slots(words)
        for probe in range(_MAX_PROBES):
            candidates = self._slots[home_slots[pending] + probe]
            is_match = pc.equal(
                cached_words.take(candidates), words.take(pending)
            ).to_numpy(False)
            entries[pending[is_match]] = candidates[is_match]
            pending = pending[~is_match & (candidates > 0)]
        return self._ids.first(self._size).take(pa.array(entries, mask=entries == 0))

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache new words, skipping any that are too long or still do not fit after eviction."""
        is_short = pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES)
        words = words.filter(is_short)
        ids = ids.filter(is_short)
        if self._room_for(words, ids) < len(words):
            # Evict the newest entries, since frequent words tend to be cached early.
            self._size -= self._size // 4
            self._slots[self._slots >= self._size] = 0
        n_added = self._room_for(words, ids)
        self._words.put(self._size, words[:n_added])
        self._ids.put(self._size, ids[:n_added])

        entries = self._size + np.arange(n_added)
        slots = self._home_slots(words[:n_added])
        self._size += n_added
        for _ in range(_MAX_PROBES):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            has_collision = self._slots[slots] != entries
            entries = entries[has_collision]
            slots = slots[has_collision] + 1

    def _room_for(self, words: pa.Array, ids: pa.Array) -> int:
        return min(self._words.room(self._size, words), self._ids.room(self._size, ids))

    def _home_slots(self, words: pa.Array) -> np.ndarray:
        """Hash each word's length and first, middle and last eight bytes to its first probe slot."""
        data, offsets = tasks.flatten_binary_array(words)
        windows = vectors.pack_uint64_windows(data)
        lengths = np.diff(offsets)
        last_start = np.maximum(lengths - 8, 0)
        unused_bits = 8 * np.maximum(8 - lengths, 0).astype(np.uint64)
        hashes = lengths.astype(np.uint64)
        for start in (0, last_start // 2, last_start):
            hashes = vectors.mix64(
                hashes + (windows[offsets[:-1] + start] >> unused_bits)
            )
        return (hashes % (len(self._slots) - _MAX_PROBES)).view(np.int64)


class _StringPool:
    """Byte strings stored in one contiguous buffer and addressed by index."""

    def __init__(self, capacity: int):
        self._data = np.empty(capacity * _BYTES_PER_STRING, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int32)

    def first(self, n: int) -> pa.Array:
        """Return a zero-copy view of the first ``n`` strings."""
        return tasks.build_binary_array(self._data, self._offsets[: n + 1])

    def room(self, n: int, values: pa.Array) -> int:
        """Return how many of ``values`` fit after the first ``n`` strings."""
        end_offsets = self._offsets[n] + tasks.flatten_binary_array(values)[1][1:]
        return min(
            int(np.searchsorted(end_offsets, len(self._data), "right")),
            len(self._offsets) - n - 1,
        )

    def put(self, n: int, values: pa.Array) -> None:
        """Store ``values`` after the first ``n`` strings."""
        data, offsets = tasks.flatten_binary_array(values)
        start = int(self._offsets[n])
        self._data[start : start + len(data)] = data
        self._offsets[n : n + len(offsets)] = start + offsets
