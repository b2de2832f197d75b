"""Array helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_repeat,
    array_sort,
    call_function,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def combinations(array: Column | str, k: int, prefix: str = "item") -> Column:
    """Return all subsets of ``k`` distinct non-null elements as structs of ``<prefix>0``, ...

    Each subset is sorted ascending, and subsets are in lexicographic order. The whole result is
    held in memory; for long arrays use :func:`signalmine.operators.subsets.explode_subsets`.
    """
    if k < 1:
        raise ValueError(f"subsets need at least one element, not {k}")

    def build_subsets(remaining: Column, selected: list[Column]) -> Column:
        def append_item(item: Column, index: Column) -> Column:
            subset = [*selected, item]
            if len(subset) == k:
                return struct(
                    *(member.alias(f"{prefix}{i}") for i, member in enumerate(subset))
                )
            return build_subsets(F.slice(remaining, index + 2, size(remaining)), subset)

        subsets = transform(remaining, append_item)
        return subsets if len(selected) == k - 1 else flatten(subsets)

    items = array_sort(array_distinct(array_compact(array)))
    return transform(
        F.array(items), lambda sorted_items: build_subsets(sorted_items, [])
    )[0]


def choose(n: Column, k: int) -> Column:
    """Compute the exact binomial coefficient for a non-negative column and a small constant."""
    result = lit(1).cast("long")
    for i in range(k):
        result = call_function("div", result * (n - i), lit(i + 1))
    return result


def literal_array(values: Sequence[int] | Sequence[float]) -> Column:
    """Build an array literal of longs or doubles in a single JVM call, regardless of length."""
    items = (
        f"{value}L" if isinstance(value, int) else f"{float(value)!r}D"
        for value in values
    )
    return expr(f"array({', '.join(items)})")


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    Spark pushes a filter below a projection by inlining the projected expression into each
    predicate. It does not inline generators, so the expensive expression is wrapped in one.
    """
    return explode(F.array(value))


def expand_value_counts(value_counts: Column) -> Column:
    """Expand (entry, count) structs into a sorted array with each entry repeated count times."""
    return flatten(
        transform(
            sort_array(value_counts),
            lambda item: array_repeat(item["entry"], item["count"].cast("int")),
        )
    )


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into an ascending array."""
    return sort_array(collect_set(value))


def explode_range(n: Column | int) -> Column:
    """Generate one row for each of 0, ..., ``n - 1``. ``n`` must be at least 1."""
    return explode(sequence(lit(0), lit(n - 1)))
