"""Parse cell files produced by another counting run, which may contain malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substr, substring_index, when

from signalmine.functions.arrays import with_pushdown_barrier
from signalmine.functions.text import split_fields
from signalmine.schemas import CELLS

_TEXT, _COUNT = r"[^$]+", r"[0-9]{1,9}"
_FIELD_PATTERNS = [_TEXT, rf"{_COUNT}(?:\.0)?", *[_TEXT] * 4, *[_COUNT] * 5]
_CELL_LINE_PATTERN = r"\A" + r"\$".join(_FIELD_PATTERNS) + r"\z"


def strip_key_prefix(line: Column) -> Column:
    """Strip the ``0`` and tab that key-value writers prepend to each line."""
    return when(line.startswith("0\t"), substr(line, lit(3))).otherwise(line)


def parse_cells(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse ``line_text`` into typed cells, requiring 11 non-empty fields and 1-9 digit numbers."""
    text = strip_key_prefix(col("line_text"))
    valid_df = lines.filter(text.rlike(_CELL_LINE_PATTERN)).withColumn(
        "fields", with_pushdown_barrier(split_fields(text))
    )

    def cast_field(index: int, dtype: str) -> Column:
        field = col("fields")[index]
        return (
            field if dtype == "string" else substring_index(field, ".", 1).cast(dtype)
        )

    return valid_df.select(
        *keep_cols,
        *(
            cast_field(i, dtype).alias(name)
            for i, (name, dtype) in enumerate(CELLS.types.items())
        ),
    )


def parse_nonempty_cells(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse cells and drop those in empty strata, where the expected count is undefined."""
    return parse_cells(lines, *keep_cols).filter(col("total_count") > 0)


def unreadable_cell_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed rows that :func:`parse_cells` rejects, unchanged."""
    return lines.filter(~strip_key_prefix(col("line_text")).rlike(_CELL_LINE_PATTERN))
