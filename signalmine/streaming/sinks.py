"""Start streaming queries that write to stored tables.

Every job accepts a trigger interval. A value such as ``"5 minutes"`` keeps the query running; the
default processes all available data and stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalmine.session import with_defaults
from signalmine.sources.batches import KeyedTable

# Rows can arrive arbitrarily late, so state is never evicted and must be able to spill to disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    base_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``.

    The checkpoint is stored under ``base_dir``.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with with_defaults(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.option("checkpointLocation", f"{base_dir}/_checkpoint").start()


def start_upsert_stream(
    table: KeyedTable, aggregate: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``. It must be grouped by the table's keys."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.upsert(batch_id, updates)
        else:
            # This batch was written before a restart, but must still run to commit its state.
            updates.write.format("noop").mode("append").save()

    return start(aggregate, upsert_batch, table.path, interval)
