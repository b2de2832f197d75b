"""Tiled cosine similarity search between two blocks of vectors, with early termination.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and puts most
of the variance in the leading dimensions. The remainder of a partial dot product is at most the
product of the two *suffix norms*, so a pair is pruned once its partial sum plus that bound falls
below the threshold.

The first bound prunes nearly all pairs, so it is computed in single precision with a margin for the
worst-case rounding error. Dot products for the remaining pairs use double precision throughout.

The bounds cannot prune a large cluster of near-duplicates. Its links are counted and merged into
components directly from the adjacency matrix, without building a full edge list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalmine.graph.components import min_reachable_nodes

BOUNDING_BOX_AXES = 12
# Rounding margin for the bounds. Similarities this close to the threshold are recomputed.
TOLERANCE = 1e-9

_CURVE_BITS = 62
_CURVE_DEVIATIONS = 8
# Switch to per-pair operations once fewer than one in this many of a tile's pairs remain.
_SPARSE_RATIO = 64
# Compute the full matrix product if more than one in this many pairs pass the first bound.
_DENSE_RATIO = 8
_LINKS_PER_MERGE = 1 << 20

IndexPairs = tuple[np.ndarray, np.ndarray]


class PrincipalAxes(NamedTuple):
    """Principal axes as columns, with the unit vectors' mean and standard deviation along each."""

    basis: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of_moments(cls, moments: np.ndarray) -> PrincipalAxes:
        """Compute the axes from the summed outer products of unit vectors augmented with a 1."""
        mean = moments[-1, :-1] / moments[-1, -1]
        second_moment = moments[:-1, :-1] / moments[-1, -1]
        variances, basis = np.linalg.eigh(second_moment - np.outer(mean, mean))
        basis = np.ascontiguousarray(basis[:, ::-1])
        return cls(
            basis, mean @ basis, np.sqrt(np.maximum(variances[::-1], TOLERANCE**2))
        )

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors and, if their dimension matches, rotate them onto these axes."""
        normalised = l2_normalise(vectors)
        return (
            normalised @ self.basis
            if normalised.shape[1] == len(self.basis)
            else normalised
        )

    def curve_keys(self, rotated: np.ndarray) -> np.ndarray:
        """Compute Z-order keys, with each bit bisecting the widest remaining axis."""
        keys = np.zeros(len(rotated), np.int64)
        if rotated.shape[1] == len(self.basis):
            widths = _CURVE_DEVIATIONS * self.deviations
            fractions = np.clip(
                (rotated - self.means) / widths + 0.5, 0, 1 - TOLERANCE
            ).T.copy()
            for _ in range(_CURVE_BITS):
                axis = widths.argmax()
                fractions[axis], bits = np.modf(2 * fractions[axis])
                keys = 2 * keys + bits.astype(np.int64)
                widths[axis] /= 2
        return keys


def iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) for each distinct dimension in ``vectors``."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, pc.list_flatten(vectors.take(rows)).to_numpy().reshape(-1, dim)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision. Rows must be finite and non-zero."""
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def compute_sketches(rotated: np.ndarray, n_axes: int) -> np.ndarray:
    """Return each vector's first ``n_axes`` coordinates followed by its suffix norm.

    The dot product of two sketches is an upper bound on the vectors' cosine similarity.
    """
    sketches = np.zeros((len(rotated), n_axes + 1))
    sketches[:, : min(n_axes, rotated.shape[1])] = rotated[:, :n_axes]
    sketches[:, -1] = np.linalg.norm(rotated[:, n_axes:], axis=1)
    return sketches


def max_squared_distance(threshold: float) -> float:
    """Return the maximum squared distance between linked unit vectors or their sketches."""
    return 2 * (1 - threshold + TOLERANCE)


class Tile:
    """A subset of a block's rows with one vector dimension and precomputed similarity bounds."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, axes: PrincipalAxes):
        self.rows = rows
        self.vectors = vectors
        self.turned = axes.turn(vectors)
        dim = vectors.shape[1]
        self.stops, sketches = [0, dim // 2, dim], compute_sketches(
            self.turned, dim // 4
        )
        self.leading = sketches.astype(np.float32)
        # Twice the worst-case error from casting two unit vectors and taking a float32 dot product.
        self.rounding = (sketches.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self.suffix_norms = {
            i: np.linalg.norm(self.turned[:, i:], axis=1) for i in self.stops
        }
        self.low = sketches.min(axis=0)
        self.high = sketches.max(axis=0)
        self.centre = self.turned.mean(axis=0)
        self.radius = np.linalg.norm(self.turned - self.centre, axis=1).max()

    def is_beyond(self, other: Tile, threshold: float) -> bool:
        """Return whether the tiles' dimensions or bounding boxes rule out every pair."""
        if self.stops != other.stops:
            return True
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        return gaps @ gaps > max_squared_distance(threshold)

    def is_within(self, other: Tile, threshold: float) -> bool:
        """Return whether the tiles' bounding spheres guarantee that every pair is linked."""
        max_distance = (
            np.linalg.norm(self.centre - other.centre) + self.radius + other.radius
        )
        return max_distance**2 < 2 * (1 - threshold - TOLERANCE)

    def links(self, other: Tile, threshold: float) -> np.ndarray:
        """Return a boolean matrix of the row pairs that meet ``threshold``, marking each once."""
        cutoff = threshold - TOLERANCE
        is_candidate = self.leading @ other.leading.T >= cutoff - self.rounding
        is_linked = is_candidate = (
            np.triu(is_candidate, 1) if other is self else is_candidate
        )
        if np.count_nonzero(is_candidate) * _DENSE_RATIO > is_candidate.size:
            cosines = self.turned @ other.turned.T
            is_linked = is_candidate & (cosines >= cutoff)
            is_candidate = is_linked & (cosines < threshold + TOLERANCE)
        a, b = _mask_to_pairs(is_candidate)
        is_linked[a, b] = False
        is_linked[self._reaching(other, a, b, threshold)] = True
        return is_linked

    def _reaching(
        self, other: Tile, a: np.ndarray, b: np.ndarray, threshold: float
    ) -> IndexPairs:
        """Return the candidate pairs that meet ``threshold``, pruning early by upper bound."""
        cutoff = threshold - TOLERANCE
        sums = np.zeros(len(a))
        for start, stop in pairwise(self.stops):
            left = self.turned[:, start:stop]
            right = other.turned[:, start:stop]
            is_dense = len(a) * _SPARSE_RATIO > len(left) * len(right)
            sums += (left @ right.T)[a, b] if is_dense else np.vecdot(left[a], right[b])
            is_candidate = (
                sums + self.suffix_norms[stop][a] * other.suffix_norms[stop][b]
                >= cutoff
            )
            a = a[is_candidate]
            b = b[is_candidate]
            sums = sums[is_candidate]
            if not len(a):
                return a, b
        borderline = np.flatnonzero(sums < threshold + TOLERANCE)
        for offset in range(0, len(borderline), len(self.rows)):
            chunk = borderline[offset : offset + len(self.rows)]
            sums[chunk] = _exact_cosines(
                self.vectors[a[chunk]], other.vectors[b[chunk]]
            )
        return a[sums >= threshold], b[sums >= threshold]


class Block:
    """A table of (node, copies, vector), sorted by ``node`` and split into tiles."""

    def __init__(self, table: pa.Table, axes: PrincipalAxes, tile_size: int):
        table = table.sort_by("node")
        self.nodes = table["node"].to_numpy()
        self.copies = table["copies"].to_numpy()
        self.tiles = [
            Tile(
                rows[start : start + tile_size],
                vectors[start : start + tile_size],
                axes,
            )
            for rows, vectors in iter_matrices_by_dimension(table["vector"])
            for start in range(0, len(rows), tile_size)
        ]

    def compare(self, other: Block, threshold: float) -> pa.RecordBatch:
        """Return (node, n_links, parent) for nodes linked across two blocks, or within one.

        ``n_links`` counts a node's neighbours, including their duplicates. Individual links are not
        returned, since the edges from each node to its ``parent`` give the same components.
        """
        if other is self:
            blocks, offset, pairs = (
                [self],
                0,
                combinations_with_replacement(self.tiles, 2),
            )
        else:
            blocks, offset, pairs = (
                [self, other],
                len(self.nodes),
                product(self.tiles, other.tiles),
            )
        acc = _LinkAccumulator(np.concatenate([block.copies for block in blocks]))
        for left, right in pairs:
            if left is not right and left.is_beyond(right, threshold):
                continue
            if left is not right and left.is_within(right, threshold):
                acc.link_all(left.rows, right.rows + offset)
            else:
                acc.link(left.rows, right.rows + offset, left.links(right, threshold))
        nodes = np.concatenate([block.nodes for block in blocks])
        has_links = acc.n_links > 0
        columns = {
            "node": nodes,
            "n_links": acc.n_links,
            "parent": nodes[acc.parents(offset)],
        }
        return pa.record_batch(
            {name: values[has_links] for name, values in columns.items()}
        )


class _LinkAccumulator:
    """Accumulates per-row link counts and connected components in bounded memory."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.n_links = np.zeros(len(copies), np.int64)
        self._roots = np.arange(len(copies))
        self._waiting = []
        self._n_waiting = 0

    def link(self, a: np.ndarray, b: np.ndarray, is_linked: np.ndarray) -> None:
        n_pairs = np.count_nonzero(is_linked)
        if not n_pairs:
            return
        if n_pairs * _SPARSE_RATIO > is_linked.size:
            adjacency = is_linked.astype(np.float64)
            self.n_links[a] += (adjacency @ self.copies[b]).astype(np.int64)
            self.n_links[b] += (self.copies[a] @ adjacency).astype(np.int64)
            left, right = _spanning_pairs(is_linked)
        else:
            left, right = _mask_to_pairs(is_linked)
            np.add.at(self.n_links, a[left], self.copies[b[right]])
            np.add.at(self.n_links, b[right], self.copies[a[left]])
        self._connect(a[left], b[right])

    def link_all(self, a: np.ndarray, b: np.ndarray) -> None:
        self.n_links[a] += self.copies[b].sum()
        self.n_links[b] += self.copies[a].sum()
        self._connect(np.append(a, b), np.full(len(a) + len(b), a[0]))

    def parents(self, boundary: int) -> np.ndarray:
        """Return each row's parent: the first row of its component on its side of ``boundary``.

        That first row points to the component's root instead. Rows in a large component therefore
        get the same parents regardless of which block theirs is compared with.
        """
        parents = self._merge().copy()
        roots, first_rows, inverse = np.unique(
            parents[boundary:], return_index=True, return_inverse=True
        )
        parents[boundary:] = boundary + first_rows[inverse]
        parents[boundary + first_rows] = roots
        return parents

    def _merge(self) -> np.ndarray:
        if self._waiting:
            merged = min_reachable_nodes(len(self._roots), *np.hstack(self._waiting))
            self._roots, self._waiting, self._n_waiting = merged[self._roots], [], 0
        return self._roots

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        edges = np.stack([self._roots[a], self._roots[b]])
        self._waiting.append(edges[:, edges[0] != edges[1]])
        self._n_waiting += self._waiting[-1].shape[1]
        if self._n_waiting > _LINKS_PER_MERGE:
            self._merge()


def _mask_to_pairs(mask: np.ndarray) -> IndexPairs:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _spanning_pairs(is_linked: np.ndarray) -> IndexPairs:
    """Return a subset of the links that preserves connectivity.

    Keeps the first link of each row and column, plus the links between the resulting components.
    """
    n_left, n_right = is_linked.shape
    a = np.append(np.arange(n_left), is_linked.argmax(axis=0))
    b = np.append(is_linked.argmax(axis=1), np.arange(n_right))
    a, b = np.stack([a, b])[:, is_linked[a, b]]
    labels = min_reachable_nodes(n_left + n_right, a, b + n_left)
    extra_a, extra_b = _mask_to_pairs(
        is_linked & (labels[:n_left, None] != labels[n_left:])
    )
    return np.append(a, extra_a), np.append(b, extra_b)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows losslessly by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _exact_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute cosine similarities from unrotated vectors, so links do not depend on the axes."""
    a, b = _rescale_rows(a), _rescale_rows(b)
    return np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
