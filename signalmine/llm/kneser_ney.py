"""An interpolated Kneser-Ney model of character 4-grams, stored in sorted arrays of hashes.

Each n-gram packs up to four 16-bit symbols into one integer, with the last symbol in the highest
bits. Symbols are nonzero, so shifting out the first one gives a lower-order n-gram that cannot
collide with a higher-order one.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    lit,
    shiftrightunsigned,
    when,
)

from signalmine.llm.vectors import mix64
from signalmine.operators.skew import skew_lookup_join
from signalmine.scratch import materialize

ORDER = 4
_SYMBOL_BITS = 16
_START, _SPACE = 1, ord(" ")
_SURROGATES = range(0xD800, 0xE000)
_FALLBACK_DISCOUNT = 0.75


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of the UTF-8 texts, and the n-gram count per text.

    Letters are lowercased, and each run of characters other than letters and combining marks is
    collapsed to one space. Texts without letters produce no n-grams.
    """
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    padded = [
        f"   {text} " if any(map(str.isalpha, text)) else "   " for text in decoded
    ]
    symbols = _build_symbol_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    offsets = np.cumsum([0, *map(len, padded)])[:-1]
    symbols[offsets] = symbols[offsets + 1] = _START
    is_space = symbols == _SPACE
    symbols = symbols[~(is_space & np.roll(is_space, 1))]

    is_start = symbols == _START
    counts = np.diff(np.flatnonzero(is_start)[::2], append=len(symbols)) - (ORDER - 1)
    ngrams = np.ndarray(
        len(symbols) - (ORDER - 1), "<u8", symbols, strides=symbols.strides
    )
    return ngrams.copy()[~(is_start[3:] | is_start[2:-1])], counts


def estimate_weights(counts: DataFrame) -> DataFrame:
    """Estimate Kneser-Ney weights per language from a (lang, gram, n) table of any size.

    This is the distributed equivalent of :meth:`CharacterModel.estimate`. It returns
    (lang, gram, share, backoff) for n-grams of all orders. Each row has either an n-gram's
    discounted probability (``share``) or a context's backoff weight; the other column is null.
    """
    counts_by_order = []
    for order in range(ORDER, 0, -1):
        context = col("gram").bitwiseAND(_context_mask(order))
        counts_by_order.append(
            counts.withColumns({"order": lit(order), "context": context})
        )
        suffix = shiftrightunsigned("gram", _SYMBOL_BITS).alias("gram")
        counts = counts.groupBy("lang", suffix).agg(count("*").alias("n"))
    ngrams = materialize(
        reduce(DataFrame.unionByName, counts_by_order), "grams-of-all-orders"
    )

    n1 = count_if(col("n") == 1)
    n2 = count_if(col("n") == 2)
    discount = when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2))
    discount = discount.otherwise(_FALLBACK_DISCOUNT).alias("discount")
    discounts = materialize(ngrams.groupBy("lang", "order").agg(discount), "discounts")
    ngrams = skew_lookup_join(ngrams, discounts, ["lang", "order"])

    backoff = (
        (first("discount") * count("*") / F.sum("n")).cast("float").alias("backoff")
    )
    contexts = ngrams.groupBy("lang", "context").agg(F.sum("n").alias("total"), backoff)
    contexts = materialize(contexts, "gram-contexts")
    discounted_prob = (
        ((col("n") - col("discount")) / col("total")).cast("float").alias("share")
    )
    # A context has at most one n-gram per symbol, so this join has no hot keys.
    discounted_probs = ngrams.join(contexts, ["lang", "context"]).select(
        "lang", "gram", discounted_prob
    )
    backoffs = contexts.select("lang", col("context").alias("gram"), "backoff")
    return materialize(
        discounted_probs.unionByName(backoffs, allowMissingColumns=True), "gram-weights"
    )


def expand_backoff_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams and contexts of all orders needed to score ``ngrams``."""
    required = []
    for order in range(ORDER, 0, -1):
        ngrams = pa.array(ngrams).unique().to_numpy()
        required += [ngrams, _ngram_context(ngrams, order)]
        ngrams = ngrams >> _SYMBOL_BITS
    return pa.array(np.concatenate(required)).unique().to_numpy()


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    # Map letters beyond 16 bits into the surrogate range, which never occurs in decoded text.
    surrogate_symbols = _SURROGATES.start + code_points % len(_SURROGATES)
    table = np.where(
        np.strings.isalpha(code_points.view("<U1")), surrogate_symbols, _SPACE
    ).astype("<u2")
    for code_point in range(1 << _SYMBOL_BITS):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


class _SortedHashLookup(NamedTuple):
    """A lookup table that uses binary search over sorted n-gram hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> _SortedHashLookup:
        hashes = mix64(ngrams)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(ngrams), default, np.float32)
        query_hashes = mix64(ngrams)
        index = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(self.hashes[index] == query_hashes, self.values[index], default)


class CharacterModel(NamedTuple):
    """Discounted probabilities (``shares``) and backoff weights per order, starting at unigrams."""

    shares: list[_SortedHashLookup]
    backoffs: list[_SortedHashLookup]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from one or more distinct n-grams and their counts."""
        model = cls([], [])
        for order in range(ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _FALLBACK_DISCOUNT
            contexts, context_ids = np.unique(
                _ngram_context(ngrams, order), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            n_successors = np.bincount(context_ids)
            model.shares.insert(
                0,
                _SortedHashLookup.of(ngrams, (counts - discount) / totals[context_ids]),
            )
            model.backoffs.insert(
                0, _SortedHashLookup.of(contexts, discount * n_successors / totals)
            )
            # Lower orders use continuation counts (distinct preceding symbols), not raw counts.
            ngrams, counts = np.unique(ngrams >> _SYMBOL_BITS, return_counts=True)
        return model

    @classmethod
    def of_weights(
        cls, ngrams: np.ndarray, discounted_probs: np.ndarray, backoffs: np.ndarray
    ) -> CharacterModel:
        """Build a partial model from rows of :func:`estimate_weights`, with nulls given as NaN."""
        lengths = sum(ngrams >> _SYMBOL_BITS * shift > 0 for shift in range(ORDER))

        def build_lookup(length: int, values: np.ndarray) -> _SortedHashLookup:
            mask = (lengths == length) & ~np.isnan(values)
            return _SortedHashLookup.of(ngrams[mask], values[mask])

        return cls(
            [build_lookup(length + 1, discounted_probs) for length in range(ORDER)],
            [build_lookup(length, backoffs) for length in range(ORDER)],
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for order, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.backoffs), 1
        ):
            suffixes = ngrams >> _SYMBOL_BITS * (ORDER - order)
            backoff_prob = (
                backoffs.get(_ngram_context(suffixes, order), 1) * probability
            )
            probability = discounted_probs.get(suffixes, 0) + backoff_prob
        return -np.log2(probability)


def _ngram_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & _context_mask(order)


def _context_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * (order - 1)) - 1
