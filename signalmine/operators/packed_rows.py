"""Reduce shuffle size by packing each row's many short values into one delimited string.

In a shuffle, every number takes eight bytes and every string at least sixteen. Compression
removes only part of that padding overhead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    octet_length,
    replace,
    split,
    transform,
    when,
    zeroifnull,
)

_SCALAR_TYPES = ("string", "int", "bigint")
_ARRAY_ELEMENT_TYPES = {f"array<{dtype}>": dtype for dtype in _SCALAR_TYPES}
_PACKABLE_TYPES = {*_SCALAR_TYPES, *_ARRAY_ELEMENT_TYPES}
_SEPARATOR = "\n"


def while_packed(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    """Pack strings, integers and arrays of them, apply a ``shuffle`` by ``key``, then unpack.

    Other columns are shuffled unpacked, as are the values of rows that would not round-trip
    exactly: those with a null string or array element, a line feed, or invalid UTF-8.
    """
    dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in _PACKABLE_TYPES and name != key
    }
    encoded = df.withColumn("_values", _values(dtypes)).drop(*dtypes)
    values, line = col("_values"), col("_line")
    # Nulls are written as an extra separator, so one count detects nulls and embedded separators.
    serialized = encoded.withColumn("_line", array_join(values, _SEPARATOR, _SEPARATOR))
    n_separators = octet_length(line) - octet_length(replace(line, lit(_SEPARATOR)))
    is_lossless = (n_separators == F.size(values) - 1) & is_valid_utf8(line)
    packed = serialized.withColumn("_line", when(is_lossless, line))
    shuffled = shuffle(packed.withColumn("_values", when(line.isNull(), values)))
    deserialized = shuffled.withColumn(
        "_values", coalesce(values, split(line, _SEPARATOR))
    )
    return deserialized.withColumns(_unpack_columns(dtypes, values)).select(*df.columns)


def _values(dtypes: dict[str, str]) -> Column:
    """Encode columns as strings: each scalar value or array length, then all array elements."""
    array_columns = [
        name for name, dtype in dtypes.items() if dtype in _ARRAY_ELEMENT_TYPES
    ]

    def encode_header_field(name: str) -> Column:
        if dtypes[name] == "string":
            return col(name)
        number = array_size(name) if name in array_columns else col(name)
        return coalesce(number.cast("string"), lit(""))

    elements = (
        coalesce(_cast_elements(col(name), "string"), F.array())
        for name in array_columns
    )
    return concat(F.array(*map(encode_header_field, dtypes)), *elements)


def _unpack_columns(dtypes: dict[str, str], values: Column) -> dict[str, Column]:
    """Decode the output of :func:`_values` back into typed columns."""
    columns, start = {}, lit(len(dtypes) + 1)
    for i, (name, dtype) in enumerate(dtypes.items()):
        header_field = (
            values[i] if dtype == "string" else when(values[i] != "", values[i])
        )
        if dtype in _ARRAY_ELEMENT_TYPES:
            size = header_field.cast("int")
            columns[name] = _cast_elements(
                F.slice(values, start, size), _ARRAY_ELEMENT_TYPES[dtype]
            )
            start += zeroifnull(size)
        else:
            columns[name] = header_field.cast(dtype)
    return columns


def _cast_elements(array: Column, dtype: str) -> Column:
    # Codegen would fuse a plain cast with the surrounding steps into a method too long for the JVM
    # to compile.
    return transform(array, lambda element: element.cast(dtype))
