"""Direct file I/O from tasks, using Spark-style paths.

Python tasks have no Hadoop client, so they access storage through PyArrow, using PyArrow's own
credentials.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from signalmine.sources.filesystem import qualify_path

# Maps Hadoop URI schemes to their PyArrow equivalents, for storage systems that both support.
_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
    "wasb": "abfs",
    "wasbs": "abfss",
}
_QUALIFIED_PATH_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL
)


def resolve_shared_folder(spark: SparkSession, folder: str) -> str:
    """Fully qualify ``folder`` so that Spark and Python tasks resolve it to the same location.

    Raises ``ValueError`` if tasks do not support its URI scheme.
    """
    to_arrow_uri(folder)
    qualified_path = qualify_path(spark, folder)
    to_arrow_uri(qualified_path)
    return qualified_path


def to_arrow_uri(path: str) -> str:
    """Convert a Hadoop path, which is not percent-encoded, to a PyArrow URI.

    A path without a scheme is treated as local.
    """
    match = _QUALIFIED_PATH_PATTERN.fullmatch(path)
    scheme, authority, uri_path = (
        match.groups("") if match else ("file", "", os.path.abspath(path))
    )
    if scheme.lower() not in _SCHEMES:
        raise ValueError(
            f"tasks cannot open {path}; use one of the schemes {', '.join(_SCHEMES)}"
        )
    if scheme.lower().startswith("wasb"):
        # PyArrow only parses the container@account form with the .dfs. host name.
        authority = authority.replace(".blob.", ".dfs.", 1)
    return f"{_SCHEMES[scheme.lower()]}://{authority}{quote(uri_path)}"


def locate(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for ``path`` and the path within it."""
    return FileSystem.from_uri(to_arrow_uri(path))


def reading(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, inner_path = locate(path)
    return file_system.open_input_file(inner_path)


def read_file_buffer(path: str) -> pa.Buffer:
    """Read a whole file. Local or mounted files are memory-mapped, so a host's workers share pages."""
    file_system, inner_path = locate(path)
    is_local = isinstance(file_system, LocalFileSystem)
    with (pa.memory_map if is_local else file_system.open_input_file)(
        inner_path
    ) as file:
        return file.read_buffer()


@contextmanager
def writing(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` once the write succeeds."""
    file_system, inner_path = locate(path)
    temp_path = f"{inner_path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, inner_path)
