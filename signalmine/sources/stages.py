"""Read and write intermediate tables so that each pipeline stage can run independently.

Most are headerless, unquoted, delimited text; a table spec without a separator uses Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    substring_index,
    when,
)

from signalmine.functions.arrays import with_pushdown_barrier
from signalmine.functions.text import split_fields
from signalmine.operators.ordering import row_index_in_partition
from signalmine.schemas import CELLS, TableSpec
from signalmine.sources.cell_files import strip_key_prefix
from signalmine.sources.filesystem import (
    is_finished,
    is_directory,
    create_writer_with_success_marker,
)

_BOM = "\N{BYTE ORDER MARK}"
# Gzip is not splittable: one task reads each file, so cap the file size.
LINES_PER_GZIP = 1_000_000


def write_stage(
    df: DataFrame, path: str, spec: TableSpec, claimed: bool = False
) -> None:
    """Write the columns in ``spec`` to a new directory, preserving row order.

    Text output stores nulls as empty fields and has no escaping, so a value containing the
    separator or a newline fails the write. Set ``claimed`` if the caller has just created the
    directory to store a metadata record in it.
    """
    mode = "append" if claimed else "errorifexists"
    if spec.separator is None:
        create_writer_with_success_marker(df.select(*spec.columns)).mode(mode).parquet(
            path
        )
        return

    def serialize_field(name: str, dtype: str) -> Column:
        text = coalesce(F.col(name).cast(dtype).cast("string"), lit(""))
        if dtype != "string":
            return text
        error_message = concat(
            lit(f"{spec.name}.{name} cannot be stored as text: "), text
        )
        is_unsafe = text.contains(spec.separator) | text.contains("\n")
        return when(is_unsafe, raise_error(error_message)).otherwise(text)

    fields = [serialize_field(name, dtype) for name, dtype in spec.types.items()]
    lines = df.select(concat_ws(spec.separator, *fields).alias("line"))
    # Readers strip a BOM at the start of a file, so double it when it is part of the data.
    line_number = row_index_in_partition(monotonically_increasing_id())
    options = {}
    if spec.bulky:
        line_number %= LINES_PER_GZIP
        options = {
            "compression": "gzip",
            "zlib.compress.level": "BEST_SPEED",
            "maxRecordsPerFile": LINES_PER_GZIP,
        }
    is_first = line_number == 0
    bom_escaped = when(
        is_first & lines.line.startswith(_BOM), concat(lit(_BOM), "line")
    )
    writer = create_writer_with_success_marker(
        lines.select(bom_escaped.otherwise(lines.line))
    )
    writer.options(**options).mode(mode).text(path)


def read_stage(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a stage's output. Malformed lines raise an error, since the data is job-generated.

    A directory must have a success marker; a file or glob is read as is. Legacy counting job output
    is also supported: ages may appear as ``40.0``, and cell lines may start with ``0`` and a tab.
    """
    if is_directory(spark, path) and not is_finished(spark, path):
        raise FileNotFoundError(
            f"{path} is not marked as finished; if it is, name its files"
        )
    if spec.separator is None:
        return spark.read.schema(spec.ddl).parquet(path)
    # Split manually: the CSV reader alters fields that start with NUL or a BOM.
    line = strip_key_prefix(F.col("value")) if spec is CELLS else F.col("value")
    fields = with_pushdown_barrier(split_fields(line, spec.separator)).alias("fields")

    def parse_field(position: int, name: str, dtype: str) -> Column:
        field = nullif(F.col("fields")[position], lit(""))
        return (substring_index(field, ".", 1) if name == "age_bucket" else field).cast(
            dtype
        )

    columns = (
        parse_field(i, *col).alias(col[0]) for i, col in enumerate(spec.types.items())
    )
    return spark.read.text(path, lineSep="\n").select(fields).select(*columns)


def write_and_reload_stage(df: DataFrame, path: str, spec: TableSpec) -> DataFrame:
    """Write a stage's output and read it back from storage."""
    write_stage(df, path, spec)
    return read_stage(df.sparkSession, path, spec)
