"""Corpus table reader and the join key for rows of ``documents``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW_KEY = ["id_hash", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table such as ``documents``, ``pages`` or ``embeddings`` from ``NAME.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, used to join results back to their documents.

    Unlike ``doc_id``, the key is never null and distinguishes different texts that share an ID.
    Unlike a hash of the text alone, it avoids skew by spreading duplicate texts across tasks.
    """
    return [
        xxhash64(source_col).alias(key_col)
        for source_col, key_col in zip(("doc_id", "text"), ROW_KEY)
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))
