"""Utilities for 64-bit fingerprints: majority voting, Hamming similarity and block masks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, lower, lpad

ALL_BITS = (1 << 64) - 1
_HASHES_PER_CHUNK = 1 << 14


def majority_bits(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return a fingerprint of the bits set in over half of ``hashes``, by count or by weight.

    Weights must be whole numbers to keep the vote exact. The result is signed, like a Spark long.
    """
    votes = np.zeros(64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        chunk = slice(start, start + _HASHES_PER_CHUNK)
        bits = np.unpackbits(hashes[chunk].view(np.uint8)).reshape(-1, 64)
        votes += (
            bits.sum(axis=0, dtype=np.uint16)
            if weights is None
            else weights[chunk] @ bits
        )
    total = len(hashes) if weights is None else weights.sum()
    return np.packbits(2 * votes > total).view(np.int64).item()


def split_bit_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the set bits of ``mask`` into ``n_blocks`` masks of nearly equal size."""
    bits = [1 << index for index in range(64) if mask >> index & 1]
    boundaries = [len(bits) * block // n_blocks for block in range(n_blocks + 1)]
    return [sum(bits[start:stop]) for start, stop in zip(boundaries, boundaries[1:])]


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed Spark long."""
    return bits - (bits >> 63 << 64)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(left.bitwiseXOR(right)) / 64
