"""Write a DataFrame of numbered lines to a single text file in parallel.

The file is split into parts by cumulative line size. Each task concatenates its consecutive lines
into blocks, which are shuffled to one task per part, so already sorted input needs no line-level
sort. Only sizes and upload receipts are collected to the driver, never the text itself.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from signalmine.sources import filesystem
from signalmine.sources.multipart import UploadPart, Upload
from signalmine.sources.object_stores import upload_for

PART_BYTES = 32 << 20

# Line sizes are aggregated into at most this many chunks. Parts end on chunk boundaries.
_MAX_CHUNKS = 100_000
_MIN_CHUNK_LINES = 256
_MAX_CONCAT_FILES = 1000

Batches = Iterator[pa.RecordBatch]

_log = logging.getLogger(__name__)


def write_single_file(
    lines: DataFrame, target: str, upload: Upload | None = None
) -> None:
    """Atomically write (pos, line) rows, numbered from 0, to the new file ``target``.

    Mounted directories, S3, Azure and Google Cloud Storage use a multipart :class:`Upload`; pass
    ``upload`` for any other multipart store. Otherwise Spark writes part files for a file system
    such as HDFS to concatenate. Without concat support, one task writes the file, with a warning.

    Partial output is removed on failure. ``lines`` is read more than once and must not change.
    """
    spark = lines.sparkSession
    if filesystem.exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    upload = upload or upload_for(spark, target)
    if upload:
        parts = plan_parts(
            lines, max(PART_BYTES, upload.min_part_bytes), upload.max_parts
        )
        _upload_parts(partition_blocks_by_part(lines, parts), parts, upload)
        return
    max_parts = _MAX_CONCAT_FILES if filesystem.supports_concat(spark, target) else 1
    if max_parts == 1:
        _log.warning(
            "%s cannot be uploaded in parts, so one task writes all of it", target
        )
    blocks = partition_blocks_by_part(lines, plan_parts(lines, PART_BYTES, max_parts))
    sorted_blocks = blocks.sortWithinPartitions("pos").select(
        col("block").cast("string")
    )
    with filesystem.temporary_folder(spark, target) as temp_dir:
        writer = sorted_blocks.write.mode("append").option("maxRecordsPerFile", 0)
        writer.text(temp_dir, compression="none", lineSep="\n")
        names = [
            name
            for name in filesystem.list_dir(spark, temp_dir)
            if name.startswith("part-")
        ]
        filesystem.publish_joined(spark, temp_dir, names, target)


def plan_parts(lines: DataFrame, min_bytes: int, max_parts: int) -> list[UploadPart]:
    """Split lines into at most ``max_parts`` parts, all but the last at least ``min_bytes``."""
    stride = max(math.ceil(lines.count() / _MAX_CHUNKS), _MIN_CHUNK_LINES)
    chunks = lines.groupBy((col("pos") - col("pos") % stride).alias("first_line"))
    chunk_sizes = sorted(chunks.agg(F.sum(octet_length("line") + 1)).collect())
    if not chunk_sizes:
        raise ValueError("a file needs at least one line")
    target_bytes = max(
        min_bytes, math.ceil(sum(size for _, size in chunk_sizes) / max_parts)
    )
    parts = [UploadPart(number=0, first_line=0, offset=0, size=0)]
    for first_line, size in chunk_sizes:
        last = parts[-1]
        if last.size < target_bytes:
            parts[-1] = last._replace(size=last.size + size)
        else:
            parts.append(
                UploadPart(len(parts), first_line, last.offset + last.size, size)
            )
    return parts


def partition_blocks_by_part(
    lines: DataFrame, parts: Sequence[UploadPart]
) -> DataFrame:
    """Return (part, pos, block) rows of newline-joined consecutive lines, partitioned by part."""
    first_lines = np.array([part.first_line for part in parts])

    def concat_lines(batches: Batches) -> Batches:
        for batch in batches:
            pos = batch["pos"].to_numpy()
            part = np.searchsorted(first_lines, pos, "right").astype(np.int32) - 1
            starts = np.flatnonzero(
                np.append(True, (np.diff(pos) != 1) | (np.diff(part) != 0))
            )
            runs = pa.ListArray.from_arrays(np.append(starts, len(pos)), batch["line"])
            blocks = pc.binary_join(runs, pa.scalar(b"\n", batch["line"].type))
            yield pa.record_batch(
                {"part": part[starts], "pos": pos[starts], "block": blocks}
            )

    encoded = lines.select("pos", col("line").cast("binary"))
    blocks = encoded.mapInArrow(concat_lines, "part int, pos long, block binary")
    return blocks.repartitionById(len(parts), "part")


def _upload_parts(
    blocks: DataFrame, parts: Sequence[UploadPart], upload: Upload
) -> None:
    def upload_part(batches: Batches) -> Batches:
        rows = pa.Table.from_batches(batches)
        part = parts[rows["part"][0].as_py()]
        buffers = (
            rows["block"][i].as_buffer()
            for i in pc.sort_indices(rows["pos"]).to_pylist()
        )
        content = b"\n".join([*buffers, b""])
        if len(content) != part.size:
            raise ValueError("the lines changed while they were being published")
        receipt = upload.put(upload_id, part, content)
        yield pa.record_batch({"part": [part.number], "receipt": [receipt]})

    upload_id = upload.begin(parts[-1].offset + parts[-1].size)
    try:
        receipts = dict(
            blocks.mapInArrow(upload_part, "part long, receipt string").collect()
        )
        upload.complete(upload_id, [receipts[part.number] for part in parts])
    except BaseException as error:
        try:
            upload.abort(upload_id)
        except Exception as abort_error:
            error.add_note(
                f"The draft {upload_id} could not be discarded: {abort_error!r}"
            )
        raise
