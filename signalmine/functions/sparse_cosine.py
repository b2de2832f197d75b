"""NumPy cosine similarity for one tile of a sparse matrix product.

The module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEAREST_NEIGHBOURS_DDL = (
    "drug string, similar_drug string, similarity double, rounded double, n_shared long"
)
# Similarities are rounded to this many decimals for ranking; ties are broken by name.
DECIMALS = 9


def best_in_tile(
    query_table: pa.Table, corpus_table: pa.Table, k: int, step: int
) -> pa.Table:
    """Find the ``k`` nearest candidates in ``corpus_table`` for each drug in ``query_table``.

    Both tables hold unit vectors as (drug, reac, weight) rows. A query entry with ``is_open`` set
    matches every corpus drug with that reaction; other entries match only corpus entries with
    ``leads`` set. Each candidate's cosine similarity includes all shared reactions. About
    ``step`` products are held in memory at a time.
    """
    codes = corpus_table["reac"].unique().sort()
    queries = _SparseVectors(
        query_table.filter(pc.is_in(query_table["reac"], codes)), codes, "is_open"
    )
    corpus = _SparseVectors(corpus_table, codes, "leads")
    closed_rows = np.flatnonzero(~queries.flag)
    closed_offsets = np.searchsorted(
        queries.drug[closed_rows], np.arange(len(queries.names) + 1)
    )
    corpus_keys = corpus.drug * len(codes) + corpus.reac

    results = []
    for left, right in _iter_candidate_batches(queries, corpus, step):
        pair_keys = queries.drug[left] * len(corpus.names) + corpus.drug[right]
        pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
        cosine = np.bincount(
            pair_idx, queries.weight[left] * corpus.weight[right] * queries.flag[left]
        )
        n_shared = np.bincount(pair_idx[queries.flag[left]], minlength=len(pairs))
        query_ids, corpus_ids = np.divmod(pairs, len(corpus.names))

        active = np.arange(len(pairs))
        cursor = closed_offsets[query_ids]
        while len(
            active := active[cursor[active] < closed_offsets[query_ids[active] + 1]]
        ):
            query_rows = closed_rows[cursor[active]]
            lookup_keys = corpus_ids[active] * len(codes) + queries.reac[query_rows]
            corpus_rows = np.minimum(
                np.searchsorted(corpus_keys, lookup_keys), len(corpus_keys) - 1
            )
            is_shared = corpus_keys[corpus_rows] == lookup_keys
            cosine[active] += (
                queries.weight[query_rows] * corpus.weight[corpus_rows] * is_shared
            )
            n_shared[active] += is_shared
            cursor[active] += 1

        cosine = np.minimum(cosine, 1.0)
        rounded = cosine.round(DECIMALS)
        rank = np.arange(len(pairs)) - np.searchsorted(query_ids, query_ids)
        # Keep k + 1 candidates because one of them may be a self-match.
        top_idx = np.lexsort((corpus_ids, -rounded, query_ids))[rank <= k]
        columns = {
            "drug": queries.names.take(query_ids[top_idx]),
            "similar_drug": corpus.names.take(corpus_ids[top_idx]),
            "similarity": cosine[top_idx],
            "rounded": rounded[top_idx],
            "n_shared": n_shared[top_idx],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results).filter(
        pc.field("drug") != pc.field("similar_drug")
    )


class _SparseVectors:
    """Sparse weights sorted by drug and reaction, with both integer-encoded in name order."""

    def __init__(self, rows: pa.Table, codes: pa.Array, flag_col: str):
        rows = rows.sort_by([("drug", "ascending"), ("reac", "ascending")])
        self.names = rows["drug"].unique()
        self.drug = pc.index_in(rows["drug"], self.names).to_numpy().astype(np.int64)
        self.reac = pc.index_in(rows["reac"], codes).to_numpy()
        self.weight = rows["weight"].to_numpy()
        self.flag = rows[flag_col].to_numpy()


def _iter_candidate_batches(
    queries: _SparseVectors, corpus: _SparseVectors, step: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, corpus) row indices in batches of about ``step``, never splitting a query."""
    # Each reaction has two posting lists: its entries with `leads` set, and all of its entries.
    postings = np.append(np.flatnonzero(corpus.flag), np.arange(len(corpus.reac)))
    keys = np.append(2 * corpus.reac[corpus.flag], 2 * corpus.reac + 1)
    postings = postings[np.argsort(keys)]
    keys = np.sort(keys)
    lookup_keys = 2 * queries.reac + queries.flag
    starts = np.searchsorted(keys, lookup_keys)
    n_matches = np.searchsorted(keys, lookup_keys, "right") - starts
    offsets = np.cumsum(n_matches) - n_matches
    batch_ids = offsets[np.searchsorted(queries.drug, queries.drug)] // step
    for batch in np.split(
        np.arange(len(lookup_keys)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        left = np.repeat(batch, n_matches[batch])
        match_idx = np.arange(len(left)) + offsets[batch[:1]] - offsets[left]
        yield left, postings[starts[left] + match_idx]
