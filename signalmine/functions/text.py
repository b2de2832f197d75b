"""Parsing, cleaning and escaping text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring_index,
    upper,
    when,
)

_LENIENT_INTEGER = r"\A *[+-]?[0-9]+(\.[0-9]*)? *\z"

# Markup characters, plus whitespace that XML parsers would normalize to spaces.
_XML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def split_fields(line: Column, separator: str = "$") -> Column:
    """Split an unquoted delimited line into fields, keeping empty ones."""
    return split(line, re.escape(separator), -1)


def null_safe_join_key(*columns: str) -> Column:
    """Combine columns into one compact join key in which nulls compare equal."""
    values = (col(name).cast("string") for name in columns)
    # Length-prefix each value so that separators inside values cannot cause key collisions.
    parts = (concat_ws(":", octet_length(value), value) for value in values)
    return concat_ws(",", *parts)


def lenient_long(field: Column) -> Column:
    """Parse a signed integer, ignoring surrounding spaces and any fraction; null if invalid."""
    return when(
        field.rlike(_LENIENT_INTEGER), substring_index(field, ".", 1).try_cast("long")
    )


def clean_name(name: Column | str) -> Column:
    """Uppercase a name, collapse repeated spaces and trim spaces and periods; null if empty."""
    single_spaced = regexp_replace(upper(name), " {2,}", " ")
    return nullif(btrim(single_spaced, lit(" .")), lit(""))


def calendar_day(text: Column) -> Column:
    """Parse exactly eight digits as a yyyyMMdd date; null if invalid."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def escape_xml_attribute(text: Column | str) -> Column:
    """Escape text for a double-quoted attribute. Characters that XML forbids become U+FFFD."""
    escaped = regexp_replace(text, _INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")
    for character, entity in _XML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
