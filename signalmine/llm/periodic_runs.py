"""Detect and collapse periodic runs: consecutive repetitions of the same word sequence.

These runs come from broken crawlers, spam and degenerate model output. A run never crosses a
document boundary, so each text is processed within its partition and no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, struct

from signalmine.llm import tasks
from signalmine.llm.tandem_repeats import find_runs

_RESULT_FIELDS = {
    "n_words": "long",
    "runs": "array<struct<start long, length long, period long>>",
    "collapsed": "binary",
}


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns computed from ``text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run (start, length,
    period) is a maximal span in which words ``period`` apart are equal, using the smallest such
    period. It has at least ``min_words`` words and ``min_repeats`` periods. Runs may overlap or
    nest, and are sorted by start, then period. ``collapsed`` drops the words after the first period
    of each run and joins the remaining words with single spaces.

    Null or blank text has no words, no runs and an empty ``collapsed``. Long text is not truncated.
    Duplicate rows are preserved, and empty input produces no rows. Other columns pass through
    unchanged, including nulls, unless their name matches one of the three output columns.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")

    def kernel(texts: pa.Array) -> pa.Array:
        return _find_runs_in_batch(texts, min_words, min_repeats)

    schema = f"struct<{', '.join(f'{name} {dtype}' for name, dtype in _RESULT_FIELDS.items())}>"
    result = tasks.apply_kernel(kernel, schema, tasks.to_utf8_bytes("text"))
    row = (
        col("row")
        .withField("n_words", col("found.n_words"))
        .withField("runs", col("found.runs"))
        .withField("collapsed", col("found.collapsed").cast("string"))
    )
    docs_with_runs = docs.select(struct("*").alias("row"), result.alias("found"))
    return docs_with_runs.select(row.alias("row")).select("row.*")


def longest_run(runs: Column) -> Column:
    """Return the longest run, or null if there are none. Break ties by start, then period."""
    position = array_position(runs["length"], array_max(runs["length"]))
    return get(runs, (position - 1).cast("int"))


def _find_runs_in_batch(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words, bounds = _split_words(texts)
    n_words = np.diff(bounds)
    ids = words.dictionary_encode()
    # Give each text a disjoint range of word ids so runs cannot cross document boundaries.
    id_offsets = np.repeat(np.arange(len(texts)) * len(ids.dictionary), n_words)
    runs = find_runs(np.append(id_offsets + ids.indices.to_numpy(), -1))
    is_long = runs.stop - runs.start >= np.maximum(min_words, min_repeats * runs.period)
    start, stop, period = (values[is_long] for values in runs)

    run_offsets = np.searchsorted(start, bounds)
    relative_start = start - np.repeat(bounds[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [relative_start, stop - start, period], ["start", "length", "period"]
    )

    start_counts, stop_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (start + period, stop)
    )
    retained_indices = np.flatnonzero(np.cumsum(start_counts - stop_counts)[:-1] == 0)
    retained_words = pa.ListArray.from_arrays(
        np.searchsorted(retained_indices, bounds), words.take(retained_indices)
    )
    return pa.StructArray.from_arrays(
        [
            n_words,
            pa.ListArray.from_arrays(run_offsets, run_structs),
            pc.binary_join(retained_words, b" "),
        ],
        list(_RESULT_FIELDS),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the n + 1 word offsets that delimit the n texts."""
    data, offsets = tasks.flatten_binary_array(
        pc.binary_join_element_wise(texts.cast("binary"), b"", b" ")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = tasks.build_binary_array(
        data[in_word], np.append(0, np.cumsum(stops - starts))
    )
    return words, np.searchsorted(starts, offsets)
