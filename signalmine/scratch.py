"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, ends the lineage of iterative jobs, and tells the planner
its true size, so that Spark broadcasts it only when it really is small.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from signalmine.session import with_defaults
from signalmine.sources.filesystem import temporary_folder

# Delete shuffle files when a job finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="signalmine-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_dir = f"signalmine-{spark.sparkContext.applicationId}"
    parent_dir = _scope.get() or f"{get_checkpoint_dir(spark)}/{app_dir}"
    return f"{parent_dir}/{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """Store tables materialized in this block in a temporary directory that is deleted on exit."""
    with temporary_folder(spark, new_scratch_path(spark, label)) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet and reading it back."""
    path = new_scratch_path(df.sparkSession, label)
    with with_defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, label: str, key: str, n_buckets: int
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"signalmine_{uuid.uuid4().hex}"
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with with_defaults(spark, SHUFFLE_CLEANUP_CONF):
        writer.saveAsTable(
            table_name, format="parquet", path=new_scratch_path(spark, label)
        )
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so this drops the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, label, rows=count("*"))
    return materialized_df, metrics["rows"]
