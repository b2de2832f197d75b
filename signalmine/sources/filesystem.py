"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide.

Neither this module nor the rest of the library deletes or overwrites a caller's files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme, authority and working directory that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def split_path(spark: SparkSession, path: str) -> tuple[str, str | None, str]:
    """Qualify ``path`` like :func:`qualify_path` and return (scheme, authority, absolute path)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority(), uri.getPath()


def hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Look up a Hadoop setting on the session, falling back to the application's configuration."""
    return spark.conf.get(name, None) or spark._jsc.hadoopConfiguration().getTrimmed(
        name
    )


def create_writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Create a writer that fails if the output exists and writes ``_SUCCESS`` on completion."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the matching paths, or ``[pattern]`` if none match so the reader reports the error."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return [status.getPath().toString() for status in matches] or [pattern]


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it on exit."""
    temp_dir = f"{prefix}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    write_bytes(spark, path, text.encode())


def input_bytes(table: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``table``."""
    fs_paths = (
        _get_fs_and_path(table.sparkSession, unquote(path))
        for path in table.inputFiles()
    )
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_paths)


def record_or_verify_inputs(spark: SparkSession, folder: str, *inputs: object) -> None:
    """Record a manifest of ``inputs`` in ``folder``, or fail if an existing manifest differs.

    DataFrames are fingerprinted by the path, size and modification time of each input file,
    and settings by their value.
    """

    def get_file_signature(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, unquote(path))
        status = fs.getFileStatus(hadoop_path)
        return f"{path} {status.getLen()} {status.getModificationTime()}"

    def fingerprint_input(value: object) -> str:
        if not isinstance(value, DataFrame):
            return repr(value)
        signatures = sorted(map(get_file_signature, value.inputFiles()))
        return f"{len(signatures)} files, {hashlib.sha256(' '.join(signatures).encode()).hexdigest()}"

    manifest_path = f"{folder}/_inputs"
    manifest = "\n".join(map(fingerprint_input, inputs))
    fs, hadoop_path = _get_fs_and_path(spark, manifest_path)
    if not fs.exists(hadoop_path):
        write_text(spark, manifest_path, manifest)
        return
    with closing(fs.open(hadoop_path)) as stream:
        # Accept an empty manifest, left by a job that crashed while writing it.
        if bytes(stream.readAllBytes()).decode() not in (manifest, ""):
            raise ValueError(
                f"{folder} was made from other inputs or settings; use a new folder"
            )


def supports_concat(spark: SparkSession, path: str) -> bool:
    """Check whether the file system can concatenate natively, as HDFS does by relinking blocks."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def publish_joined(
    spark: SparkSession, folder: str, names: Sequence[str], target: str
) -> None:
    """Merge staged files into a new ``target``. Multiple files require :func:`supports_concat`."""
    staging_path = f"{folder}/{names[0] if len(names) == 1 else 'joined'}"
    if len(names) != 1:
        fs, merged_path = _get_fs_and_path(spark, staging_path)
        fs.create(merged_path, False).close()
        part_paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, _HADOOP_PATH_CLASS), len(names)
        )
        part_paths[:] = [
            _get_fs_and_path(spark, f"{folder}/{name}")[1] for name in names
        ]
        fs.concat(merged_path, part_paths)
    commit_path(spark, staging_path, target)


def commit_path(spark: SparkSession, staging_path: str, target: str) -> None:
    """Rename a fully written file or directory to ``target``, which must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{target} exists already")
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"{target} could not be published")
