"""Test helpers for comparing results, running reference SQL and collecting Spark metrics."""

import json
import math
from collections.abc import Callable
from functools import reduce
from operator import getitem
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, repeat

from signalmine.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual, expected, rel: float = 1e-7, floor: float = 1e-12
) -> list[tuple]:
    """Assert rows match in any order, within a float tolerance; return the sorted actual rows."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=rel, abs_tol=floor)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"
    return actual


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> list[tuple]:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    return assert_same_rows(df, rows)


def capture_spark_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return only the Spark events logged during it."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / "events").read_text().splitlines()]


def sum_task_metric(events: list[dict], *metric_path: str) -> int:
    """Sum the task metric at the nested key path ``metric_path`` across all tasks."""
    task_metrics = filter(None, (event.get("Task Metrics") for event in events))
    return sum(reduce(getitem, metric_path, metrics) for metrics in task_metrics)


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the number of rows that ``action`` reads from files."""
    return sum_task_metric(
        capture_spark_events(spark, log_dir, action), "Input Metrics", "Records Read"
    )


def measure_shuffle_write(
    spark: SparkSession,
    log_dir: Path,
    action: Callable[[], object],
    unit: str = "Records",
) -> int:
    """Return the total shuffle write of ``action``, in ``Records`` or ``Bytes``."""
    events = capture_spark_events(spark, log_dir, action)
    return sum_task_metric(events, "Shuffle Write Metrics", f"Shuffle {unit} Written")


def count_operator_output_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Sum the output row counts of all operators that ``action`` runs, including joins."""
    task_ends = (
        e
        for e in capture_spark_events(spark, log_dir, action)
        if e["Event"] == "SparkListenerTaskEnd"
    )
    metrics = (
        metric for event in task_ends for metric in event["Task Info"]["Accumulables"]
    )
    return sum(
        int(metric["Update"])
        for metric in metrics
        if metric["Name"] == "number of output rows"
    )


def count_broadcast_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the number of rows broadcast by the joins in ``action``."""
    events, accumulator_ids = capture_spark_events(spark, log_dir, action), set()
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            accumulator_ids |= {
                m["accumulatorId"]
                for m in node["metrics"]
                if "output rows" in m["name"]
            }
    updates = dict(
        update for event in events for update in event.get("accumUpdates", [])
    )
    return sum(updates.get(accumulator_id, 0) for accumulator_id in accumulator_ids)


def make_numbered_lines(spark, n: int):
    line = concat(repeat(lit("é"), (col("id") % 300).cast("int")), col("id") % 7)
    return spark.range(n, numPartitions=3).select(
        col("id").alias("pos"), line.alias("line")
    )


def expected_file_bytes(n: int) -> bytes:
    return "".join(f"{'é' * (pos % 300)}{pos % 7}\n" for pos in range(n)).encode()


def _sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), doubles
