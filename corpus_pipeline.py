"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) and processes the previous stage's full output.
All but the last return exactly the columns of ``documents``; extra columns are dropped regardless
of name. Nulls in ``doc_id``, ``lang``, ``source`` and ``n_chars`` never cause a row to be dropped,
texts are never truncated on input, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from signalmine.llm.decontamination import drop_contaminated
from signalmine.llm.language_id import drop_rejected, train_language_identifier
from signalmine.llm.near_dedup import drop_near_duplicates
from signalmine.llm.queries import packed_pieces
from signalmine.llm.substring_dedup import remove_repeats
from signalmine.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from signalmine.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Null, empty and letter-free texts are always dropped. If there are no labels, all other rows
    are kept. Duplicate rows are kept or dropped together, and ``lang`` is not modified.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_rejected(docs, train_language_identifier(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (3-word SimHash, Hamming distance at most 2).

    The row with the smallest id is kept (nulls last), with ties broken by hash. Exact duplicates
    form one cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes and update ``n_chars`` for changed rows.

    Documents that become empty are dropped, including both copies of a duplicate row of at least
    that length. Null, empty and short texts are unchanged.
    """
    deduped_df = remove_repeats(
        docs.select(*DOCUMENT_COLUMNS), min_bytes=200, drop_emptied=True
    )
    n_chars = when(size("repeats") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, returning each chunk's ids and position.

    A null or empty text yields only the end-of-text id. Duplicate rows are packed separately.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
