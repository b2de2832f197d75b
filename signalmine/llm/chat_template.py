"""Format and parse the chat template using column expressions.

A turn consists of ``### role:``, a newline, its text, ``</turn>`` and a newline. Inside a role or
text, ``###`` and ``</turn>`` are replaced by backslash escape sequences to prevent turn injection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    instr,
    length,
    lit,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    substring,
    when,
)

_OPENER, _AFTER_ROLE, _CLOSER = "### ", ":\n", "</turn>\n"
# Escape backslashes first, so that every backslash in the output starts an escape sequence.
_TEXT_ESCAPES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": "\\n"}


def format_turns(
    turns: DataFrame, keys: Sequence[str], loss_role: str = "assistant"
) -> DataFrame:
    """Format each conversation's (turn, role, text) rows into one (keys, text, spans) row.

    ``spans`` holds (start, length, loss) for each turn's escaped text, in zero-based code points;
    ``loss`` is true for the turns of ``loss_role``. A null role or text is treated as empty.
    """
    header = concat(lit(_OPENER), _escape("role", _ROLE_ESCAPES), lit(_AFTER_ROLE))
    formatted_turns = turns.withColumn("text", _escape("text", _TEXT_ESCAPES)).select(
        *keys,
        "turn",
        concat(header, "text", lit(_CLOSER)).alias("piece"),
        length("text").cast("long").alias("length"),
        col("role").eqNullSafe(loss_role).alias("loss"),
    )
    start = _cumulative_length("piece", keys) - len(_CLOSER) - col("length")
    return (
        formatted_turns.withColumn(
            "span", struct(start.alias("start"), "length", "loss")
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("turn", "piece", "span"))).alias("turns"))
        .withColumns(
            {"text": array_join("turns.piece", ""), "spans": col("turns.span")}
        )
        .drop("turns")
    )


def parse_turns(formatted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the output of :func:`format_turns` back into (keys, turn, role, text, loss_text) rows.

    Role and text are parsed from the formatted text alone. ``loss_text`` is the text covered by the
    turn's span if that span is in the loss mask, and empty otherwise.
    """
    formatted_turns = array_remove(split("text", f"(?<={_CLOSER})"), "").alias("piece")
    exploded_turns = posexplode(arrays_zip(formatted_turns, "spans")).alias(
        "turn", "part"
    )
    turns = formatted.select(*keys, exploded_turns).select(
        *keys, "turn", "part.piece", "part.spans.*"
    )

    turn_text = col("piece")
    role_end = instr("piece", _AFTER_ROLE)
    role = substring(turn_text, len(_OPENER) + 1, role_end - len(_OPENER) - 1)
    body_start = role_end + len(_AFTER_ROLE)
    body = substring(
        turn_text, body_start, length(turn_text) - len(_CLOSER) - body_start + 1
    )
    turn_start = _cumulative_length("piece", keys) - length(turn_text)
    span_text = substring(turn_text, col("start") - turn_start + 1, col("length"))
    return turns.select(
        *keys,
        "turn",
        _unescape(role, _ROLE_ESCAPES).alias("role"),
        _unescape(body, _TEXT_ESCAPES).alias("text"),
        when(col("loss"), _unescape(span_text, _TEXT_ESCAPES))
        .otherwise("")
        .alias("loss_text"),
    )


def _cumulative_length(column: str, keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(length(column)).over(window)


def _escape(column: str, escapes: dict[str, str]) -> Column:
    text = coalesce(column, lit(""))
    for literal, escaped in escapes.items():
        text = replace(text, lit(literal), lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for literal, escaped in reversed(escapes.items()):
        text = replace(text, lit(escaped), lit(literal))
    return text
