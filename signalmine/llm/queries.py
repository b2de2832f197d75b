"""Queries that run the text operators with production settings on the tables in a data directory.

The reports at the end take DataFrames instead, such as a dataset and a received copy of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from signalmine.llm import hamming, ranges, tasks
from signalmine.llm.chat_template import parse_turns
from signalmine.llm.decontamination import find_contamination
from signalmine.llm.embedding_dedup import find_embedding_duplicate_groups
from signalmine.llm.fingerprints import count_neighbours, weighted_simhash
from signalmine.llm.html_extraction import extract_main_text
from signalmine.llm.language_id import identify_language, train_language_identifier
from signalmine.llm.merkle import (
    build_manifest,
    concat_proof_siblings,
    verify_documents,
)
from signalmine.llm.near_dedup import find_near_duplicate_groups
from signalmine.llm.packing import pack_documents
from signalmine.llm.periodic_runs import find_periodic_runs, longest_run
from signalmine.llm.reply_trees import BRANCH_COLUMNS, format_conversations
from signalmine.llm.substring_dedup import find_repeats, remaining_bytes
from signalmine.llm.tables import read_corpus_table
from signalmine.llm.token_store import write_token_store
from signalmine.llm.tokenizing import Vocabulary, ids_crc32
from signalmine.scratch import materialize, new_scratch_path

EOS_TOKEN_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", hamming.to_hex("fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    identifier = train_language_identifier(docs.filter(~held_out))
    return identify_language(docs, identifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of up to 2,048 tokens and return the pieces with token ids."""
    vocabulary = Vocabulary.load(docs.sparkSession, PACKING_TOKENIZER, EOS_TOKEN_ID)
    pieces, sequences = pack_documents(docs, vocabulary)
    pieces = pieces.withColumn("ids_crc32", ids_crc32(col("ids"), vocabulary.id_bytes))
    return pieces.join(sequences, "window").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "rank",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        ranges.total_length("repeats").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(remaining_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(spark, STORE_TOKENIZER, EOS_TOKEN_ID)
    store = write_token_store(docs, vocabulary, new_scratch_path(spark, "token-store"))
    checksum = crc32("ids").alias("ids_crc32")
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", checksum
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, duplicate group and keep flag."""
    return find_embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def edit_report(edits: DataFrame) -> DataFrame:
    """Report each document's fingerprint similarity to its edited text and to another document.

    ``edits`` has columns (doc_id, key, text, edited, next_key), where ``next_key`` references the
    other document's ``key``.
    """
    fingerprints = edits.select(
        "doc_id",
        "key",
        "next_key",
        zeroifnull(length("text")).cast("long").alias("n_chars"),
        sha2(tasks.to_utf8_bytes("edited"), 256).alias("edited_sha256"),
        weighted_simhash("text").alias("fingerprint"),
        weighted_simhash("edited").alias("edited_fingerprint"),
    )
    fingerprints = materialize(fingerprints, "edited-fingerprints")
    next_fingerprints = (
        fingerprints.select("key", "fingerprint")
        .distinct()
        .toDF("next_key", "next_fingerprint")
    )
    fingerprint = col("fingerprint")
    return (
        count_neighbours(fingerprints)
        .join(next_fingerprints, "next_key", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            hamming.to_hex(fingerprint).alias("fingerprint"),
            hamming.to_hex("edited_fingerprint").alias("edited_fingerprint"),
            hamming.hamming_similarity(fingerprint, col("edited_fingerprint")).alias(
                "near_edited"
            ),
            hamming.hamming_similarity(fingerprint, col("next_fingerprint")).alias(
                "near_next"
            ),
            "n_neighbours",
        )
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and loss mask."""
    formatted = format_conversations(turns)
    formatted = formatted.withColumn("formatted_chars", length("text").cast("long"))

    def concat_in_turn_order(text: Column) -> Column:
        parts = sort_array(collect_list(struct("turn", text.alias("part"))))
        return array_join(parts["part"], "")

    keys = [*BRANCH_COLUMNS, "formatted_chars"]
    serialized_turn = concat("role", lit("\n"), "text", lit("\n"))
    aggregations = {
        "n_turns": count("*"),
        "turns_sha256": sha2(concat_in_turn_order(serialized_turn), 256),
        "loss_chars": F.sum(length("loss_text")),
        "loss_sha256": sha2(concat_in_turn_order(col("loss_text")), 256),
    }
    return (
        parse_turns(formatted, keys)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(col("tree_id").alias("conv_id"), *aggregations, "formatted_chars")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's longest run, with digests of all its runs and its collapsed text."""

    def serialize_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    docs_with_runs = find_periodic_runs(docs.select("doc_id", "text"))
    return docs_with_runs.withColumn("longest", longest_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", serialize_run), ""), 256).alias(
            "runs_sha256"
        ),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def manifest_audit(published: DataFrame, received: DataFrame) -> DataFrame:
    """Verify each received document against the published version using Merkle proofs."""
    return verify_documents(received, build_manifest(published)).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(concat_proof_siblings("proof"), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
