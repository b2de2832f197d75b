"""Read quarterly deliveries: unquoted, ``$``-delimited demographics, drug and reaction files.

Parsing is permissive, so a malformed line never fails a job: empty, missing and unparseable fields
become null, extra fields are ignored, and lines without a valid report ID are dropped.
Use :func:`classify_lines` before loading to find the lines that would be dropped or lose data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    rtrim,
    substring,
    substring_index,
    when,
)

from signalmine.functions.arrays import with_pushdown_barrier
from signalmine.functions.text import lenient_long, split_fields
from signalmine.schemas import (
    DEMOGRAPHICS,
    DRUGS,
    SPECS_BY_FILE_PREFIX,
    REACTIONS,
    TableSpec,
)
from signalmine.sources.filesystem import make_dirs
from signalmine.sources.lines import read_lines, write_lines
from signalmine.sources.tables import ReportTables

LINE_CLASSES = ("blank", "header", "bad_isr", "short", "long", "ok")


class Delivery(NamedTuple):
    """Input path for each table: a directory or a glob such as ``inbox/DEMO*``."""

    demographics: str
    drugs: str
    reactions: str


def read_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Read the demographics files under ``path`` into 23 typed columns."""
    return parse_lines(read_lines(spark, path), DEMOGRAPHICS)


def read_drugs(spark: SparkSession, path: str) -> DataFrame:
    """Read the drug files under ``path`` into 12 typed columns."""
    return parse_lines(read_lines(spark, path), DRUGS)


def read_reactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the reaction files under ``path`` into 2 typed columns."""
    return parse_lines(read_lines(spark, path), REACTIONS)


def read_delivery(spark: SparkSession, delivery: Delivery) -> ReportTables:
    """Read all three tables of a delivery."""
    return ReportTables(
        read_demographics(spark, delivery.demographics),
        read_drugs(spark, delivery.drugs),
        read_reactions(spark, delivery.reactions),
    )


def parse_lines(lines: DataFrame, spec: TableSpec, *keep_cols: str) -> DataFrame:
    """Parse each ``line_text`` with a report ID into the ``spec`` columns, then ``keep_cols``."""
    valid_df = lines.filter(extract_isr().isNotNull()).withColumn(
        "fields", with_pushdown_barrier(split_fields(_strip_trailing_cr()))
    )

    def cast_field(index: int, dtype: str) -> Column:
        field = get("fields", index)
        return nullif(field, lit("")) if dtype == "string" else lenient_long(field)

    return valid_df.select(
        *(
            cast_field(i, dtype).alias(name)
            for i, (name, dtype) in enumerate(spec.types.items())
        ),
        *keep_cols,
    )


def parse_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse lines, keeping ``file_name`` and deriving ``file_quarter`` from it (null if absent)."""
    quarter = nullif(
        regexp_extract("file_name", r"^[A-Z]{4}([0-9]{2}Q[1-4])", 1), lit("")
    )
    parsed_df = parse_lines(lines, spec, "file_name")
    return parsed_df.withColumn("file_quarter", concat(lit("20"), quarter))


def extract_isr() -> Column:
    """Extract the report ID from the first field of ``line_text``, or null if it is invalid."""
    return lenient_long(substring_index(_strip_trailing_cr(), "$", 1))


def is_quarterly_file() -> Column:
    """Check whether ``file_name`` starts with one of the three table prefixes."""
    return _file_prefix().isin(*SPECS_BY_FILE_PREFIX)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Filter to quarterly files and add ``line_class``, the first match in ``LINE_CLASSES``."""
    widths = [
        when(_file_prefix() == prefix, len(spec.types))
        for prefix, spec in SPECS_BY_FILE_PREFIX.items()
    ]
    content, width = col("content"), col("width")

    def has_min_delimiters(text: Column, min_count: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit("$"))) >= min_count

    line_class = (
        when(content == "", "blank")
        .when(substring_index(content, "$", 1) == "ISR", "header")
        .when(extract_isr().isNull(), "bad_isr")
        .when(~has_min_delimiters(content, width - 1), "short")
        .when(has_min_delimiters(rtrim(content, lit("$")), width), "long")
        .otherwise("ok")
    )
    return (
        lines.filter(is_quarterly_file())
        .withColumns({"content": _strip_trailing_cr(), "width": coalesce(*widths)})
        .select(*lines.columns, with_pushdown_barrier(line_class).alias("line_class"))
    )


def count_line_classes(classified_df: DataFrame) -> DataFrame:
    """Count the lines in each file, in total (``n_lines``) and by class."""
    counts = (
        count_if(col("line_class") == name).alias(f"n_{name}") for name in LINE_CLASSES
    )
    return classified_df.groupBy("file_name").agg(count("*").alias("n_lines"), *counts)


def unpack_delivery(lines: DataFrame, output_dir: str) -> Delivery:
    """Restore a delivery archived as (file_name, line_text) into one subdirectory per table."""
    write_lines(
        lines.filter(is_quarterly_file()).withColumn("kind", _file_prefix()),
        output_dir,
        "kind",
    )
    delivery = Delivery(
        *(f"{output_dir}/kind={prefix}" for prefix in SPECS_BY_FILE_PREFIX)
    )
    for table_dir in delivery:
        make_dirs(lines.sparkSession, table_dir)
    return delivery


def _file_prefix() -> Column:
    return substring("file_name", 1, 4)


def _strip_trailing_cr() -> Column:
    """Strip a single trailing carriage return from ``line_text``."""
    line = col("line_text")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
