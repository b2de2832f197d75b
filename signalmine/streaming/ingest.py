"""Ingest quarterly files into typed tables as they arrive in a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from signalmine.operators.reports import union_by_name
from signalmine.schemas import (
    SPECS_BY_FILE_PREFIX,
    LOADED_TABLE_SPECS,
    REJECTED_LINES,
    TableSpec,
)
from signalmine.session import run_concurrently
from signalmine.sources.batches import AppendTable
from signalmine.sources.deliveries import classify_lines, extract_isr, parse_rows
from signalmine.sources.lines import stream_lines
from signalmine.streaming.sinks import start


class DeliveryLoader:
    """Loads each line of each quarterly file exactly once into its table or the quarantine."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.quarantine = AppendTable(spark, folder, REJECTED_LINES)
        self.tables = {
            spec.name: AppendTable(
                spark, folder, TableSpec(spec.name, f"{spec.ddl}, file_name string")
            )
            for spec in LOADED_TABLE_SPECS.values()
        }

    def watch(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that loads unprocessed files under ``landing_dir``."""
        lines = stream_lines(self.spark, landing_dir, files_per_batch)
        return start(lines, self._load, self.folder, interval)

    def summary(self) -> DataFrame:
        """Return accepted and rejected line counts, distinct reports and max ``isr`` per file."""
        accepted = [
            table.read().select("file_name", "isr") for table in self.tables.values()
        ]
        return (
            union_by_name(*accepted, self.quarantine.read().select("file_name"))
            .groupBy("file_name")
            .agg(
                count("isr").alias("n_accepted"),
                count_if(col("isr").isNull()).alias("n_rejected"),
                count_distinct("isr").alias("n_reports"),
                F.max("isr").alias("max_isr"),
            )
        )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        rejected = classify_lines(lines.filter(extract_isr().isNull()))
        writes = [partial(self.quarantine.append, batch_id, rejected)]
        for prefix, spec in SPECS_BY_FILE_PREFIX.items():
            rows = parse_rows(lines.filter(col("file_name").startswith(prefix)), spec)
            writes.append(partial(self.tables[spec.name].append, batch_id, rows))
        run_concurrently(lines.sparkSession, *writes)
