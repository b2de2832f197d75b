"""Skew-tolerant joins for data in which a single key holds a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from signalmine.functions.arrays import explode_range
from signalmine.functions.text import null_safe_join_key
from signalmine.scratch import materialize, materialize_and_count
from signalmine.session import get_broadcast_threshold, get_shuffle_partitions

MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 10_000
MAX_SALTS = 2048
# Maximum size of a key bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 18
# Lets a join reuse an existing partitioning on a subset of its join keys.
REUSE_PARTITIONING_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

SkewedKeys = tuple[DataFrame, int]


def num_salts_for(n_rows: Column) -> Column:
    """Return the number of salts for a key with ``n_rows`` rows."""
    return least(ceil(n_rows / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")


def skew_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: Column | None = None,
) -> DataFrame:
    """Equi-join ``table`` onto ``rows``, which may be skewed. ``how`` is inner or any left join.

    A table under the session's broadcast threshold uses a plain join, which Spark runs without
    shuffling ``rows``. Otherwise the hot keys are salted. Only the hot key list is broadcast. It is
    capped at ``MAX_HOT_KEYS`` entries, so a key left unsalted by the cap holds at most
    ``1 / MAX_HOT_KEYS`` of the rows.

    ``load`` estimates the row count per key from a ``table`` with unique keys, which avoids
    counting ``rows``. If keys also repeat in ``table``, use :func:`salted_many_to_many_join`.
    """
    keys = list(keys)
    if _fits_broadcast(table):
        return rows.join(table, keys, how)

    key_counts = (
        rows.groupBy(*keys).count() if load is None else table.withColumn("count", load)
    )
    hot_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_salts_for(col("count")).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    # Salting by source partition ID spreads even exact duplicates, reads no extra columns, and is
    # deterministic across task retries.
    salt = pmod(spark_partition_id(), n_salts)
    salted_rows = rows.join(hot_keys, keys, "left").withColumn("_salt", salt)
    salted_table = table.join(hot_keys, keys, "left").withColumn(
        "_salt", explode_range(n_salts)
    )
    joined = salted_rows.drop("_salts").join(
        salted_table.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def bitmap_anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join materialized ``rows`` with ``excluded`` on ``key``, without shuffling most rows.

    Keys present in both tables are hashed into a bounded-size bitmap that acts as a prefilter.
    Only rows whose bit is set go through the exact join.
    """
    key_counts = rows.groupBy(key).count()
    common_keys = key_counts.join(
        excluded.select(key).distinct().hint("merge"), key, "left_semi"
    )
    common_keys = materialize(common_keys, "shared-keys")
    bit_index = pmod(xxhash64(key), lit(64 * BITMAP_WORDS)).cast("int")
    word_index = shiftright(bit_index, 6).alias("_word")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = common_keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    with_bits = rows.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_candidate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        with_bits.filter(x).select(*rows.columns) for x in (is_candidate, ~is_candidate)
    )
    return unmatched.unionByName(
        skew_lookup_join(candidates, common_keys, [key], "left_anti", load=col("count"))
    )


def copartitioned_lookup_join(
    rows: DataFrame, group: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join each lookup table onto distinct ``rows``, on ``group`` and its key in ``tables``.

    All inputs are partitioned by group, so with ``REUSE_PARTITIONING_CONF`` the rows are shuffled
    once for all joins. Skewed groups are salted, with the salt count capped so that a group's
    replicated lookup rows never outnumber its rows in ``rows``.
    """
    if all(map(_fits_broadcast, tables.values())):
        keys = [group]
    else:
        sides = [rows.select(group, lit(True).alias("is_row"))]
        sides += [table.select(group, lit(False)) for table in tables.values()]
        n_rows = count_if("is_row")
        n_lookup_rows = count_if(~col("is_row"))
        capped_salts = least(
            num_salts_for(n_rows), floor(n_rows / (n_lookup_rows + 1))
        ).alias("_salts")
        hot_keys = (
            reduce(DataFrame.union, sides)
            .groupBy(group)
            .agg(capped_salts)
            .filter("_salts > 1")
        )
        hot_keys = materialize(
            hot_keys.orderBy(desc("_salts"), group).limit(MAX_HOT_KEYS), "hot-keys"
        )
        keys, n_salts = [group, "_salt"], coalesce("_salts", lit(1))

        def salt_and_repartition(table: DataFrame, salt: Column) -> DataFrame:
            salted = table.join(broadcast(hot_keys), group, "left").withColumn(
                "_salt", salt
            )
            return repartition_across_tasks(salted.drop("_salts"), *keys)

        rows = salt_and_repartition(rows, pmod(xxhash64(*tables), n_salts))
        tables = {
            key: salt_and_repartition(table, explode_range(n_salts))
            for key, table in tables.items()
        }
    for key, table in tables.items():
        rows = rows.join(table, [*keys, key], "left")
    return rows.drop("_salt")


def crowded_keys(tables: Sequence[DataFrame], key: str) -> SkewedKeys:
    """Return the materialized (key, sizes) of keys with a large join output, and the key count."""
    sides = (
        table.select(key, lit(side).alias("side")) for side, table in enumerate(tables)
    )
    sizes = [
        count_if(col("side") == side).cast("double") for side in range(len(tables))
    ]
    key_counts = reduce(DataFrame.union, sides).dropna().groupBy(key)
    key_counts = key_counts.agg(
        array(*sizes).alias("sizes"), reduce(mul, sizes).alias("count")
    )
    return materialize_and_count(
        key_counts.filter(col("count") > ROWS_PER_SALT), "crowded-keys"
    )


def salted_many_to_many_join(
    tables: Sequence[DataFrame], key: str, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Inner-join tables on a ``key`` that may repeat in each of them, salting the skewed keys.

    A key's salt count depends on its join output size. The table with the most rows for that key
    is salted round-robin, regardless of its partitioning, and the key's rows in the other tables
    are replicated to every salt. Joins of the same tables can reuse one :func:`crowded_keys` result.
    All other keys use a plain join, which needs no shuffle if the tables are bucketed by ``key``.
    """

    def join_all(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
        return reduce(lambda left, right: left.join(right, list(keys)), dfs)

    key_counts, n_skewed = skewed_keys or crowded_keys(tables, key)
    if not n_skewed:
        return join_all(tables, key)
    n_output_rows = reduce(mul, (col("sizes")[side] for side in range(len(tables))))
    max_side_rows = array_max("sizes")
    hot_keys = key_counts.orderBy(n_output_rows.desc(), key).limit(MAX_HOT_KEYS)
    hot_keys = hot_keys.select(
        key,
        least(num_salts_for(n_output_rows), max_side_rows).cast("int").alias("_salts"),
        (array_position("sizes", max_side_rows) - 1).alias("_dealt"),
    )
    hot_keys = materialize(hot_keys, "hot-keys")

    def salt_hot_rows(side: int, table: DataFrame) -> DataFrame:
        is_largest_side = col("_dealt") == side
        n_salts = col("_salts")
        # Sort by a hash of the row content so that salts are deterministic across task retries.
        hot_rows = table.join(broadcast(hot_keys), key)
        hot_rows = hot_rows.sortWithinPartitions(
            when(is_largest_side, xxhash64(*table.columns))
        )
        row_salt = array(pmod(col("_row") + spark_partition_id(), n_salts))
        salt = explode(
            when(is_largest_side, row_salt).otherwise(sequence(lit(0), n_salts - 1))
        )
        numbered = hot_rows.withColumn("_row", monotonically_increasing_id())
        return repartition_across_tasks(
            numbered.select(*table.columns, salt.alias("_salt")), key, "_salt"
        )

    salted = (salt_hot_rows(side, table) for side, table in enumerate(tables))
    unsalted = (table.join(broadcast(hot_keys), key, "left_anti") for table in tables)
    return join_all(unsalted, key).unionByName(
        join_all(salted, key, "_salt").drop("_salt")
    )


def null_safe_semi_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``lookup`` on all columns of ``lookup``, treating nulls as equal."""
    key = null_safe_join_key(*lookup.columns).alias("_key")
    matched = skew_lookup_join(
        rows.select("*", key), lookup.select(key).distinct(), ["_key"], "left_semi"
    )
    return matched.drop("_key")


def repartition_across_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before work that costs far more than the input size suggests.

    The partition count is explicit so that adaptive query execution does not coalesce them.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is under the session's threshold."""
    return broadcast(table) if _fits_broadcast(table) else table


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = get_broadcast_threshold(table.sparkSession)
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
