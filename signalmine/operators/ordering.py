"""Global row numbers and running sums without a single-partition window.

The table is range-partitioned, sorted and materialized once, which keeps the partition boundaries
stable. Each partition is then processed independently and offset by the totals of the preceding
partitions. Only one number per shuffle partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from signalmine.functions.arrays import literal_array
from signalmine.scratch import materialize
from signalmine.session import create_local_df

# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``; ties are broken arbitrarily."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (partition_offset,) = _preceding_partition_totals(sorted_df, [lit(1)])
    return sorted_df.select(
        *df.columns, (partition_offset + col("_row") + start).alias(output_column)
    )


def with_file_order_row_number(
    stored_df: DataFrame, output_column: str, start: int = 0
) -> DataFrame:
    """Like :func:`with_row_number`, but skip the sort for a table that one job wrote in order.

    Spark reads file splits in arbitrary order, so each split's rows are offset to their global
    position. One row per split is collected to the driver.
    """
    split_columns = {
        "_file": col("_metadata.file_name"),
        "_byte": col("_metadata.file_block_start"),
    }
    indexed_df = stored_df.withColumns(
        split_columns | {"_slot": monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "slots")
    split_stats = (
        indexed_df.groupBy(*split_columns).agg(F.min("_slot"), count("*")).collect()
    )
    # Sort by file name length first: the task number exceeds five digits from 100,000 files on.
    split_stats.sort(key=lambda row: (len(row[0]), *row))
    offsets, position = [], start
    for file_name, block_start, first_id, n_rows in split_stats:
        offsets.append((file_name, block_start, position - first_id))
        position += n_rows
    offsets = create_local_df(
        stored_df.sparkSession, offsets, "_file string, _byte long, _shift long"
    )
    row_number = (col("_slot") + col("_shift")).alias(output_column)
    return indexed_df.join(offsets, list(split_columns)).select(
        *stored_df.columns, row_number
    )


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a running sum column for each named expression, up to and including the current row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _preceding_partition_totals(sorted_df, list(values.values()))
    sums = [
        (offset + zeroifnull(F.sum(value).over(running_window))).alias(name)
        for (name, value), offset in zip(values.items(), offsets)
    ]
    return sorted_df.select(*df.columns, *sums)


def row_index_in_partition(increasing_id: Column) -> Column:
    """Extract the row index within its partition from a ``monotonically_increasing_id``."""
    return increasing_id.bitwiseAND((1 << _ROW_BITS) - 1)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # The last sort key lets a long run of tied rows be split across partitions.
    sorted_df = df.withColumn("_source", spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    indexed_df = sorted_df.select(
        *df.columns, monotonically_increasing_id().alias("_slot")
    )
    return materialize(indexed_df, "sorted").withColumns(
        {
            "_range": shiftright("_slot", _ROW_BITS).cast("int"),
            "_row": row_index_in_partition(col("_slot")),
        }
    )


def _preceding_partition_totals(
    sorted_df: DataFrame, values: Sequence[Column]
) -> list[Column]:
    """Return each expression's sum over all partitions preceding the row's partition."""
    partition_sums = sorted_df.groupBy("_range").agg(*map(F.sum, values)).collect()
    n_partitions = max((row[0] for row in partition_sums), default=0) + 1
    offsets = []
    for position in range(1, len(values) + 1):
        totals = {row[0]: row[position] for row in partition_sums}
        prefix_sums = accumulate(
            (totals.get(index) or 0 for index in range(n_partitions)), initial=0
        )
        offsets.append(get(literal_array(list(prefix_sums)), "_range"))
    return offsets
