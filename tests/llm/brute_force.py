"""Brute-force reference implementations of the text operators."""

import hashlib
import re
import zlib
from collections import Counter
from functools import cache
from itertools import groupby
from os import environ
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def simhash(text: str | None, shingle_words: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def hamming_components(fingerprints, radius: int) -> dict[int, int]:
    """Map each distinct fingerprint to the smallest member of its connected component."""
    labels, values = {}, sorted(set(fingerprints))
    for seed in values:
        frontier = [] if seed in labels else [seed]
        labels.setdefault(seed, seed)
        for value in frontier:
            neighbors = [
                v
                for v in values
                if v not in labels and (v ^ value).bit_count() <= radius
            ]
            labels |= dict.fromkeys(neighbors, seed)
            frontier += neighbors
    return labels


def find_true_runs(flags) -> list[tuple[int, int]]:
    runs, start = [], 0
    for flag, run in groupby(flags):
        stop = start + len(list(run))
        runs += [(start, stop)] * bool(flag)
        start = stop
    return runs


def repeats(texts, min_bytes: int) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]

    def iter_windows(data):
        return (data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1))

    counts = Counter(window for data in encoded for window in iter_windows(data))
    spans = []
    for data in encoded:
        covered = bytearray(len(data))
        for start, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                covered[start : start + min_bytes] = b"\1" * min_bytes
        spans.append(find_true_runs(covered))
    return spans


def contamination(texts, items, window: int = 13) -> list[tuple]:
    """Return (word count, matched spans, matched item ids) for each text."""

    def split_words(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            id_str = "" if item_id is None else str(item_id)
            ids_by_ngram.setdefault(words[start : start + window], set()).add(id_str)
    results, lengths = [], set(map(len, ids_by_ngram))
    for words in map(split_words, texts):
        hit_mask, ids = [False] * len(words), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ids_by_ngram.get(words[start : start + length]):
                    hit_mask[start : start + length] = [True] * length
                    ids |= matched_ids
        results.append((len(words), find_true_runs(hit_mask), sorted(ids)))
    return results


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(environ["TOKENIZER_DIR"], name)))


def tokenize(name: str, text: str | None) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def periodic_runs(
    words, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, found by trying every period."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(ids) // min_repeats + 1):
        edges = np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        starts, stops = np.flatnonzero(edges).reshape(-1, 2).T
        lengths = stops - starts + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    return sorted(((*span, q) for span, q in periods.items()), key=lambda run: run[::2])


def collapsed(words, runs) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def summarize_runs(words) -> tuple:
    runs = periodic_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return len(runs), *longest_stats, sha256(serialized), sha256(collapsed(words, runs))


def merkle_leaf(doc: tuple) -> str:
    doc_id, text, lang, source, n_chars = doc
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and an inclusion proof for each leaf."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    groups = [leaves[start : start + arity] for start in range(0, len(leaves), arity)]
    root, parent_proofs = build_merkle_tree(
        [sha256("".join(group)) for group in groups], arity
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def build_merkle_manifest(docs, arity: int = 3) -> list[tuple]:
    """Return (doc_id, source, position, leaf, subroot, root, proof) rows ordered by position."""

    def sort_key(doc):
        return (
            doc[3] is not None,
            (doc[3] or "").encode(),
            doc[0] is None,
            doc[0],
            merkle_leaf(doc),
        )

    sources = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda doc: doc[3])
    ]
    trees = [
        build_merkle_tree(list(map(merkle_leaf, group)), arity) for group in sources
    ]
    root, upper_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    rows = []
    for group, (subroot, proofs), upper in zip(sources, trees, upper_proofs):
        for doc, proof in zip(group, proofs):
            rows.append(
                (
                    doc[0],
                    doc[3],
                    len(rows),
                    merkle_leaf(doc),
                    subroot,
                    root,
                    proof + upper,
                )
            )
    return rows


def audit_merkle_manifest(published, received) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof digest, computed root, verified) per document.

    Document ids must be unique.
    """
    received_leaves = {doc[0]: merkle_leaf(doc) for doc in received}
    rows = []
    for doc_id, _, _, leaf, subroot, root, proof in build_merkle_manifest(published):
        computed = received_leaves[doc_id]
        for left, right in proof:
            computed = sha256(left + computed + right)
        proof_digest = sha256("".join(left + right for left, right in proof))
        rows.append(
            (doc_id, leaf, subroot, root, proof_digest, computed, computed == root)
        )
    return rows


def embedding_groups(rows, threshold: float = 0.95) -> list[tuple]:
    """Return (vec_id, n_links, component_id, component_size, kept) using all-pairs cosines."""
    indices_by_dim, neighbors = {}, [[] for _ in rows]
    for i, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            indices_by_dim.setdefault(len(vector), []).append(i)
    for indices in map(np.array, indices_by_dim.values()):
        matrix = np.array([rows[i][1] for i in indices], np.float64)
        norms = np.linalg.norm(matrix, axis=1)
        for i, cosines in zip(indices, matrix @ matrix.T / np.outer(norms, norms)):
            neighbors[i] = indices[(cosines >= threshold) & (indices != i)].tolist()
    results, seen = [], set()
    for seed in range(len(rows)):
        group = [] if seed in seen else [seed]
        seen.add(seed)
        for i in group:
            group += [j for j in neighbors[i] if j not in seen]
            seen.update(neighbors[i])
        label = min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for i in group:
            results.append(
                (rows[i][0], len(neighbors[i]), label, len(group), rows[i][0] == label)
            )
    return results
