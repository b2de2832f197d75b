"""Read and write text files as DataFrames of (file_name, line_text).

A logical file is either a regular file or a ``file_name=NAME`` partition directory of part files,
which allows a large file to be written by multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from signalmine.sources.filesystem import expand_glob

# Split on line feeds only; carriage returns are handled by downstream parsers.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_PARTITION_DIR_PREFIX = "file_name="
_BOM = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under a directory or glob."""
    # Spark can expand the glob itself, but logs a stack trace when it does.
    return _with_file_name(spark.read.text(expand_glob(spark, path), **_READ_OPTIONS))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read lines like :func:`read_lines`, as a stream that processes each new file once."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(path, **_READ_OPTIONS))


def write_lines(lines: DataFrame, output_dir: str, *partition_cols: str) -> None:
    """Append lines to ``output_dir``, partitioned by ``partition_cols`` and then ``file_name``."""

    def create_writer(df: DataFrame) -> DataFrameWriter:
        output_df = df.select(*partition_cols, "file_name", "line_text")
        return output_df.write.mode("append").partitionBy(*partition_cols, "file_name")

    has_bom = col("line_text").startswith(_BOM).eqNullSafe(True)
    observation = Observation()
    create_writer(
        lines.observe(observation, count_if(has_bom).alias("n")).filter(~has_bom)
    ).text(output_dir)
    # Readers strip a byte-order mark (BOM) at the start of a file. To preserve the rare line that
    # starts with one, write it to its own part file with an extra BOM prepended.
    if observation.get["n"]:
        escaped_text = concat(lit(_BOM), "line_text")
        bom_lines = lines.filter(has_bom).withColumn("line_text", escaped_text)
        create_writer(bom_lines).option("maxRecordsPerFile", 1).text(output_dir)


def _with_file_name(df: DataFrame) -> DataFrame:
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    partition_value = substr(
        substring_index(path_suffix, "/", 1), lit(len(_PARTITION_DIR_PREFIX) + 1)
    )

    def percent_decode(name: Column) -> Column:
        decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
        return when(name.contains("%"), coalesce(decoded, name)).otherwise(name)

    # Decode partition values twice: they are escaped once on write and again in the path URI.
    file_name = when(
        path_suffix.startswith(_PARTITION_DIR_PREFIX), percent_decode(partition_value)
    ).otherwise(substring_index(path_suffix, "/", -1))
    lines = df.select(file_name.alias("file_name"), col("value").alias("line_text"))
    return lines.withColumn("file_name", percent_decode(col("file_name")))
