"""Helpers for running NumPy kernels in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from signalmine.scratch import new_scratch_path
from signalmine.sources.filesystem import write_bytes

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 8 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``, making this package available to the workers."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def apply_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    payload: Column,
    *extra_cols: Column | str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF over slices of a binary ``payload`` and ``extra_cols``."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(columns[0]), limit)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    prepare_session(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(payload, *extra_cols)


def slice_by_size(sizes: Iterable[int], limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    sizes = np.asarray(sizes, np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def split_batches_by_size(
    batches: Batches, column: str, limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds roughly ``limit`` bytes of a binary column."""
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch[column]), limit):
            yield batch[chunk]


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that no group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the n + 1 offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of :func:`flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run kernels that depend on this package."""
    # With Spark's default, one batch of long texts can use a large share of a worker's memory.
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _MAX_BATCH_BYTES)
    _ship_package(spark)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the workers, unless it was loaded from an archive they already have."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'package')}.zip"
    write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
