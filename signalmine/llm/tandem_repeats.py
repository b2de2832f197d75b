"""Find all runs (maximal repetitions) using branching tandem repeats and an enhanced suffix array.

A tandem repeat ``ww`` is *branching* if the next symbol does not continue its period. The suffixes
starting at its two halves then share exactly ``len(w)`` symbols, so they lie in different children
of the LCP interval of that depth (Stoye and Gusfield, 2002; Abouelhoda, Kurtz and Ohlebusch, 2004).
Every run ends in a branching tandem repeat, which is rotated left to find the start of the run.

Intervals are represented as pairs of suffix array bounds; no tree is built. Memory use is linear,
and each step is vectorized across all texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from signalmine.llm.tasks import slice_by_size
from signalmine.llm.vectors import concatenated_ranges, run_start_mask

_ITEMS_PER_STEP = 1 << 20
_SEARCHES_PER_STEP = 1 << 13


class Runs(NamedTuple):
    """Ranges ``[start, stop)`` and their smallest periods."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


def find_runs(symbols: np.ndarray) -> Runs:
    """Return all maximal ranges that repeat their smallest period at least twice.

    Results are sorted by start and period. The last symbol must be unique. Concatenated texts are
    searched independently if their alphabets are disjoint.
    """
    suffixes, ranks = suffix_array(symbols)
    stop, period = _find_branching_tandem_repeats(
        suffixes, ranks, lcp_array(symbols, suffixes, ranks)
    )
    order = np.lexsort((period, stop))
    stop = stop[order]
    period = period[order]
    run_chunks = [np.empty((3, 0), np.int64)]
    while len(stop):
        # Among tandem repeats with the same end, the shortest is primitive. Longer ones contained
        # in its run only repeat its period, so they merge into that run without being rotated.
        is_shortest = run_start_mask(stop)
        ends = stop[is_shortest]
        periods = period[is_shortest]
        repeat_starts = ends - 2 * periods
        starts = repeat_starts - _longest_common_extension(
            symbols, repeat_starts - 1, repeat_starts - 1 + periods, -1
        )
        run_chunks.append(np.stack([starts, ends, periods]))
        starts_before_run = stop - 2 * period < starts[np.cumsum(is_shortest) - 1]
        stop = stop[starts_before_run]
        period = period[starts_before_run]
    runs = np.hstack(run_chunks)
    return Runs(*runs[:, np.lexsort((runs[2], runs[0]))])


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse (the rank of each suffix) by prefix doubling.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    suffixes = np.arange(n)
    ranks = np.empty(n, np.int64)
    tied = np.arange(n)
    keys, prefix_len = symbols, 1
    while len(tied):
        order = np.argsort(keys)
        active_suffixes = suffixes[tied] = suffixes[tied][order]
        is_group_start = run_start_mask(keys[order])
        ranks[active_suffixes] = np.maximum.accumulate(tied * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        active_suffixes = active_suffixes[is_tied]
        keys = ranks[active_suffixes] * n + ranks[active_suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes, ranks


def lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, plus a trailing 0.

    If both suffixes are preceded by the same symbol, the value is one less than that of the suffix
    starting one position earlier. Only the remaining (irreducible) values are computed by direct
    comparison, which takes O(n log n) regardless of how repetitive the text is.
    """
    positions = np.arange(len(symbols))
    predecessors = suffixes[ranks - 1]
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])
    match_ends = positions.copy()
    match_ends[irreducible] += _longest_common_extension(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return np.append((np.maximum.accumulate(match_ends) - positions)[suffixes], 0)


def _find_branching_tandem_repeats(
    suffixes: np.ndarray, ranks: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Return a two-row array with the stop position and period of each branching tandem repeat.

    Each positive LCP value separates a child of the interval at that depth from the preceding
    children. For each suffix on the smaller side, the larger side is probed for a suffix ``depth``
    positions away, so each suffix is processed O(log n) times.
    """
    split = np.flatnonzero(lcp)
    depth, last_idx = lcp[split], len(lcp) - 1
    low = last_idx - _find_first_at_most(lcp[::-1], last_idx - split + 1, depth - 1)
    high = _find_first_at_most(lcp, split + 1, depth)
    left_is_smaller = split - low <= high - split
    smaller_start = np.where(left_is_smaller, low, split)
    size = np.minimum(split - low, high - split)
    larger_start, larger_end = np.where(left_is_smaller, [split, high], [low, split])

    repeats = [np.empty((2, 0), np.int64)]
    for chunk in slice_by_size(size, _ITEMS_PER_STEP):
        probes = suffixes[concatenated_ranges(smaller_start[chunk], size[chunk])]
        period, start, end = (
            np.repeat(values[chunk], size[chunk])
            for values in (depth, larger_start, larger_end)
        )
        for candidates in (probes + period, probes - period):
            # Negative positions map to the last symbol, whose suffix is not in any interval.
            rank = ranks[np.maximum(candidates, -1)]
            matches = np.flatnonzero((start <= rank) & (rank < end))
            second_half = np.maximum(probes[matches], candidates[matches])
            repeats.append(np.stack([second_half + period[matches], period[matches]]))
    return np.hstack(repeats)


def _find_first_at_most(
    values: np.ndarray, starts: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each of ``starts`` whose value is at most ``limit``.

    The last value must be at most ``limit``. Searches run in small chunks because, for fully
    periodic text, every search visits all levels of the hierarchy.
    """
    levels, indices = [values], np.empty_like(starts)
    while len(values) > 2:
        values = np.append(np.minimum(values[:-1:2], values[1::2]), values[-1])
        levels.append(values)
    for offset in range(0, len(starts), _SEARCHES_PER_STEP):
        chunk = slice(offset, offset + _SEARCHES_PER_STEP)
        indices[chunk] = _search_min_hierarchy(levels, starts[chunk], limit[chunk])
    return indices


def _search_min_hierarchy(
    levels: list[np.ndarray], starts: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Search the current pair of values, recursing into the level of pairwise minima on a miss."""
    values, *upper_levels = levels
    indices = starts | (values[starts] > limit)
    unresolved = np.flatnonzero(values[indices] > limit)
    if len(unresolved):
        pair_start = 2 * _search_min_hierarchy(
            upper_levels, indices[unresolved] // 2 + 1, limit[unresolved]
        )
        indices[unresolved] = pair_start + (values[pair_start] > limit[unresolved])
    return indices


def _longest_common_extension(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length from distinct positions ``a`` and ``b``, scanning in ``direction``.

    Positions wrap around, so the unique last symbol acts as a sentinel in both directions.
    """
    lengths = (symbols[a] == symbols[b]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 1
    while len(active):
        width = max(min(2 * width, _ITEMS_PER_STEP // len(active)), 1)
        offsets = direction * (lengths[active, None] + np.arange(width))
        symbols_a, symbols_b = (
            symbols.take(starts[active, None] + offsets, mode="wrap")
            for starts in (a, b)
        )
        n_matched = np.logical_and.accumulate(symbols_a == symbols_b, axis=1).sum(
            axis=1
        )
        lengths[active] += n_matched
        active = active[n_matched == width]
    return lengths
