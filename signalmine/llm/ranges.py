"""Column helpers for arrays of half-open (start, stop) ranges.

Both the starts and the stops must be in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    lit,
    struct,
    transform,
    zip_with,
)

_UNBOUNDED_END = 2**31 - 1


def span(start: Column, stop: Column) -> Column:
    """Build a (start, stop) range struct."""
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def coalesce_to_empty(ranges: Column | str) -> Column:
    """Return ``ranges``, or an empty array if it is null."""
    return coalesce(ranges, array().cast("array<struct<start int, stop int>>"))


def gaps(ranges: Column, end: Column) -> Column:
    """Return the maximal ranges between 0 and ``end`` not covered by ``ranges``."""
    starts = array_prepend(ranges["stop"], 0)
    stops = array_append(ranges["start"], end)
    return F.filter(
        zip_with(starts, stops, span), lambda gap: gap["start"] < gap["stop"]
    )


def merged(ranges: Column) -> Column:
    """Merge overlapping and adjacent ranges."""
    end = lit(_UNBOUNDED_END)
    # Bind the inner gaps through a one-element array to avoid computing them twice.
    return transform(array(gaps(ranges, end)), lambda uncovered: gaps(uncovered, end))[
        0
    ]


def total_length(ranges: Column | str) -> Column:
    """Return the sum of the range lengths."""
    zero = lit(0).cast("long")
    return aggregate(ranges, zero, lambda acc, x: acc + x["stop"] - x["start"])
