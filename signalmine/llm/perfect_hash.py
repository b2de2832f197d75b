"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., 2009).

A key is a pair of independent 64-bit hashes. The first selects a bucket of about two keys, and each
bucket stores one *pilot*: the seed that maps its keys to free slots. A single-key bucket needs no
search; its pilot is the bitwise complement of its assigned slot.
"""

from __future__ import annotations

import numpy as np

from signalmine.llm.vectors import mix64

_KEYS_PER_BUCKET = 2


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(hash1: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index into the pilot array."""
    return (mix64(hash1) % bucket_count(n_keys)).astype(np.int64)


def compute_slots(
    hash1: np.ndarray, hash2: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys collide with known keys."""
    hashed = mix64(hash2 ^ mix64(hash1 + pilots.astype(np.uint64))) % n_keys
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct keys to slots 0 to n - 1 without collisions."""
    n_keys = len(hash1)
    if len(set(zip(hash1.tolist(), hash2.tolist()))) < n_keys:
        raise ValueError("the keys of a perfect hash function must be distinct")
    buckets = compute_buckets(hash1, n_keys)
    sizes = np.bincount(buckets)[buckets]
    by_bucket = np.argsort(buckets, kind="stable")
    pilots = np.zeros(bucket_count(n_keys), "<i4")
    occupied = np.zeros(n_keys, bool)
    slot_to_key = np.empty(n_keys, np.int64)

    # Place the largest buckets first, while most slots are free. Each candidate pilot is tested
    # against all pending buckets of the same size in one vectorized pass.
    for size in range(sizes.max(), 1, -1):
        pending = by_bucket[sizes[by_bucket] == size].reshape(-1, size)
        pilot = np.zeros(1, "<i4")
        while len(pending):
            slots = compute_slots(hash1[pending], hash2[pending], pilot, n_keys)
            slot_to_key[slots] = pending
            collision_free = (~occupied[slots] & (slot_to_key[slots] == pending)).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pilots[buckets[pending[collision_free, 0]]] = pilot
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots
