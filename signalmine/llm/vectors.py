"""NumPy hashing and indexing helpers shared by several kernels."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def pack_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64 that preserves their sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def ngram_hashes(values: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every n-gram of ``length`` items, where each input value represents ``covered`` items."""
    hashes = values.astype(np.uint64, copy=False)
    while covered < length:
        step = min(covered, length - covered)
        prefix_hashes = hashes[:-step]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * _GOLDEN_GAMMA + hashes[step:]
        covered += step
    return mix64(hashes)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the leftmost hash. The choice is
    independent of values outside the window.
    """
    sort_keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        covered += step
    return (sort_keys & _LOW_32_BITS_MASK).view(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
