"""Multipart uploads: tasks write parts in parallel, and the file is visible only once complete.

This module is pickled by value, so executors do not need the library installed.
"""

from __future__ import annotations

import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import Any, NamedTuple, Protocol

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SOURCES_PER_COMPOSE = 32


class UploadPart(NamedTuple):
    """Metadata for one part of a file: zero-based number, first line, byte offset and size."""

    number: int
    first_line: int
    offset: int
    size: int


class Upload(Protocol):
    """Multipart upload of one new file. Only :meth:`put` runs on executors and handles data."""

    min_part_bytes: int
    max_parts: int

    def begin(self, size: int) -> str:
        """Start an upload of ``size`` bytes and return its ID."""

    def put(self, upload_id: str, part: UploadPart, content: bytes) -> str:
        """Upload a part and return its ID. A retried task uploads the same part again."""

    def complete(self, upload_id: str, part_ids: Sequence[str]) -> None:
        """Commit the parts as the target file, failing if it has been created in the meantime."""

    def abort(self, upload_id: str) -> None:
        """Abort the upload and discard its parts."""


@dataclass(frozen=True)
class MountedUpload:
    """Upload to a mount shared by all nodes, writing each part at its offset in a staging file."""

    path: str
    min_part_bytes: int = 1
    max_parts: int = 10_000

    def begin(self, size: int) -> str:
        parent_dir, name = os.path.split(self.path)
        os.makedirs(parent_dir, exist_ok=True)
        staging_path = os.path.join(parent_dir, f".{name}.{uuid.uuid4().hex}")
        with open(staging_path, "xb") as file:
            file.truncate(size)
        return staging_path

    def put(self, upload_id: str, part: UploadPart, content: bytes) -> str:
        with open(upload_id, "r+b") as file:
            file.seek(part.offset)
            file.write(content)
            file.flush()
            os.fsync(file)
        return ""

    def complete(self, upload_id: str, part_ids: Sequence[str]) -> None:
        if os.path.lexists(self.path):
            raise FileExistsError(f"{self.path} exists already")
        os.rename(upload_id, self.path)

    def abort(self, upload_id: str) -> None:
        os.remove(upload_id)


@dataclass(frozen=True)
class S3Upload:
    """Multipart upload to an S3-compatible store. ``connect`` creates a boto3-style client.

    ``options``, such as encryption settings, are passed to ``create_multipart_upload``.
    """

    connect: Callable[[], Any] = field(repr=False)
    bucket: str
    key: str
    options: dict[str, str] = field(default_factory=dict)
    min_part_bytes: int = 5 << 20
    max_parts: int = 10_000

    def begin(self, size: int) -> str:
        return self._call("create_multipart_upload", **self.options)["UploadId"]

    def put(self, upload_id: str, part: UploadPart, content: bytes) -> str:
        response = self._call(
            "upload_part", UploadId=upload_id, PartNumber=part.number + 1, Body=content
        )
        return response["ETag"]

    def complete(self, upload_id: str, part_ids: Sequence[str]) -> None:
        parts = [
            {"PartNumber": number, "ETag": etag}
            for number, etag in enumerate(part_ids, 1)
        ]
        self._call(
            "complete_multipart_upload",
            UploadId=upload_id,
            MultipartUpload={"Parts": parts},
            IfNoneMatch="*",
        )

    def abort(self, upload_id: str) -> None:
        self._call("abort_multipart_upload", UploadId=upload_id)

    def _call(self, name: str, **kwargs: Any) -> dict:
        return getattr(self.connect(), name)(Bucket=self.bucket, Key=self.key, **kwargs)


@dataclass(frozen=True)
class BlockBlobUpload:
    """Block blob upload to Azure Storage. ``connect`` creates the ``BlobClient``.

    Parts are staged as blocks prefixed with the upload ID, so separate exports never collide.
    ``options`` are passed to ``commit_block_list``.
    """

    connect: Callable[[], Any] = field(repr=False)
    options: dict[str, Any] = field(default_factory=dict)
    min_part_bytes: int = 1
    max_parts: int = 50_000

    def begin(self, size: int) -> str:
        return uuid.uuid4().hex

    def put(self, upload_id: str, part: UploadPart, content: bytes) -> str:
        # All block IDs in a blob must have the same length.
        block_id = f"{upload_id}{part.number:05}"
        self.connect().stage_block(block_id, content)
        return block_id

    def complete(self, upload_id: str, part_ids: Sequence[str]) -> None:
        self.connect().commit_block_list(
            list(part_ids), if_none_match="*", **self.options
        )

    def abort(self, upload_id: str) -> None:
        """No-op: Azure has no abort API. Uncommitted blocks stay hidden and expire after a week."""


@dataclass(frozen=True)
class ComposedUpload:
    """Composite upload to Google Cloud Storage. ``connect`` creates a ``storage.Client``.

    Parts are staged as objects under a hidden prefix next to the target, then composed in batches.
    """

    connect: Callable[[], Any] = field(repr=False)
    bucket: str
    key: str
    min_part_bytes: int = 1
    max_parts: int = 10_000

    def begin(self, size: int) -> str:
        parent_dir, name = posixpath.split(self.key)
        return posixpath.join(parent_dir, f".{name}.{uuid.uuid4().hex}")

    def put(self, upload_id: str, part: UploadPart, content: bytes) -> str:
        blob = self._bucket().blob(f"{upload_id}/{part.number}")
        blob.upload_from_string(content)
        return blob.name

    def complete(self, upload_id: str, part_ids: Sequence[str]) -> None:
        bucket = self._bucket()

        def compose_batch(sources: Sequence[Any]) -> Any:
            composite_blob = bucket.blob(f"{upload_id}/{uuid.uuid4().hex}")
            composite_blob.compose(list(sources))
            return composite_blob

        blobs = list(map(bucket.blob, part_ids))
        while len(blobs) > _SOURCES_PER_COMPOSE:
            blobs = list(map(compose_batch, batched(blobs, _SOURCES_PER_COMPOSE)))
        bucket.blob(self.key).compose(blobs, if_generation_match=0)
        self.abort(upload_id)

    def abort(self, upload_id: str) -> None:
        for blob in self._bucket().list_blobs(prefix=f"{upload_id}/"):
            blob.delete()

    def _bucket(self) -> Any:
        return self.connect().bucket(self.bucket)
