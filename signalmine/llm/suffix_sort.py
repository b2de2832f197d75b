"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders the suffixes by their first few bytes. Suffixes that are still tied share
a long prefix, and each such group is sorted with a blind trie, which reads each suffix in full only
once. Quicksort keeps partitioning any group that is too large for a trie. Both phases process all
groups in lockstep, so the work runs in NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from signalmine.llm.vectors import pack_uint64_windows, run_start_mask

SHALLOW_BYTES = 16
MAX_TRIE_SIZE = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``positions`` by bucket and their first ``depth`` bytes.

    Buckets must be numbered from 0, ``depth`` must be at least 8, and every suffix must have at
    least ``depth`` bytes. Returns the suffix array, as indexes into ``positions``, and a mask of
    the entries that tie with their predecessor.
    """
    rank, deep_suffixes = _multikey_quicksort(
        pack_uint64_windows(data).astype(np.uint64), positions, buckets, depth
    )
    deep_suffixes = np.flatnonzero(deep_suffixes)
    if len(deep_suffixes):
        deep_suffixes = deep_suffixes[np.argsort(rank[deep_suffixes])]
        rank[deep_suffixes] += _BlindTries(
            data, positions[deep_suffixes], run_start_mask(rank[deep_suffixes]), depth
        ).ranks()
    order = np.argsort(rank)
    return order, ~run_start_mask(rank[order])


def _multikey_quicksort(
    words: np.ndarray, positions: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting rank of each suffix's group and whether that group needs a trie."""
    rank = np.empty(len(positions), np.int64)
    needs_trie = np.zeros(len(positions), bool)
    # Each group's pivot is its last member, so one initial permutation randomizes all pivots.
    active = np.random.default_rng(0).permutation(len(positions))
    group = buckets[active]
    sizes = np.bincount(buckets)
    group_starts = np.cumsum(sizes) - sizes
    matched_bytes = np.zeros(len(sizes), np.int64)
    while len(active):
        keys = words[positions[active] + np.minimum(matched_bytes, depth - 8)[group]]
        pivots = np.empty(len(group_starts), np.uint64)
        pivots[group] = keys
        pivots = pivots[group]
        group = 3 * group + (keys >= pivots) + (keys > pivots)

        sizes = np.bincount(group, minlength=3 * len(group_starts)).reshape(-1, 3)
        group_starts = (
            group_starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        ).ravel()
        matched_bytes = (matched_bytes[:, None] + (0, 8, 0)).ravel()
        sizes = sizes.ravel()
        is_unsorted = (sizes > 1) & (matched_bytes < depth)
        needs_partition = is_unsorted & (
            (matched_bytes < SHALLOW_BYTES) | (sizes > MAX_TRIE_SIZE)
        )

        is_active = needs_partition[group]
        finished = np.flatnonzero(~is_active)
        remaining = np.flatnonzero(is_active)
        rank[active[finished]] = group_starts[group[finished]]
        needs_trie[active[finished]] = is_unsorted[group[finished]]
        active = active[remaining]
        group = (np.cumsum(needs_partition) - 1)[group[remaining]]
        group_starts = group_starts[needs_partition]
        matched_bytes = matched_bytes[needs_partition]
    return rank, needs_trie


class _BlindTries:
    """One binary blind trie per group. Nodes store only the bit index where their subtrees diverge.

    Inserting suffix i creates node i, with children ``links[2 * i]`` and ``links[2 * i + 1]``. Its
    leaf is encoded as ``~i``. A group's first suffix needs no node, so its link stores the root.
    """

    def __init__(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        is_group_start: np.ndarray,
        depth: int,
    ):
        self.data, self.positions = data, positions
        self.prefixes = sliding_window_view(data, depth)
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(positions))
        self.root_link = 2 * np.repeat(group_starts, sizes)
        self.links = np.empty(2 * len(positions), np.int64)
        self.links[2 * group_starts] = ~group_starts
        self.parting_bit = np.empty(len(positions), np.int64)
        self.left_leaves = np.empty(len(positions), np.int64)
        self.leaves = np.empty(len(positions), np.int64)
        for offset in range(1, sizes.max()):
            group_starts = group_starts[sizes > offset]
            sizes = sizes[sizes > offset]
            self._insert(group_starts + offset)

    def ranks(self) -> np.ndarray:
        """Return the zero-based dense rank of each suffix within its group."""
        return self._descend(np.arange(len(self.positions)))[1]

    def _bit(self, suffixes: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return (
            self.data[self.positions[suffixes] + (bit_idx >> 3)] >> (7 - (bit_idx & 7))
        ) & 1

    def _descend(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf each suffix reaches by testing only branch bits, and that leaf's rank."""
        node = self.links[self.root_link[suffixes]]
        leaf_rank = np.zeros(len(suffixes), np.int64)
        active = np.flatnonzero(node >= 0)
        while len(active):
            current = node[active]
            side = self._bit(suffixes[active], self.parting_bit[current])
            leaf_rank[active] += side * self.left_leaves[current]
            node[active] = self.links[2 * current + side]
            active = active[node[active] >= 0]
        return ~node, leaf_rank

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert one suffix into each of several tries, skipping duplicates of existing leaves."""
        nearest_leaf, _ = self._descend(suffixes)
        suffix_pos = self.positions[suffixes]
        leaf_pos = self.positions[nearest_leaf]
        mismatch_offset = (self.prefixes[suffix_pos] != self.prefixes[leaf_pos]).argmax(
            axis=1
        )
        diff_bits = (
            self.data[suffix_pos + mismatch_offset]
            ^ self.data[leaf_pos + mismatch_offset]
        )
        is_new = diff_bits != 0
        suffixes = suffixes[is_new]
        branch_bit = (8 * mismatch_offset + _LEADING_ZEROS[diff_bits])[is_new]

        link = self.root_link[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            current = self.links[link[active]]
            is_ancestor = (current >= 0) & (
                self.parting_bit[current] < branch_bit[active]
            )
            active = active[is_ancestor]
            current = current[is_ancestor]
            side = self._bit(suffixes[active], self.parting_bit[current])
            self.leaves[current] += 1
            self.left_leaves[current] += 1 - side
            link[active] = 2 * current + side

        subtree = self.links[link]
        side = self._bit(suffixes, branch_bit)
        subtree_leaves = np.where(subtree >= 0, self.leaves[subtree], 1)
        self.parting_bit[suffixes] = branch_bit
        self.leaves[suffixes] = subtree_leaves + 1
        self.left_leaves[suffixes] = np.where(side, subtree_leaves, 1)
        self.links[2 * suffixes + side] = ~suffixes
        self.links[2 * suffixes + 1 - side] = subtree
        self.links[link] = suffixes
