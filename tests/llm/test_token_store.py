import os
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from signalmine.llm import perfect_hash, queries, shared_files
from signalmine.llm.queries import STORE_TOKENIZER
from signalmine.llm.token_store import TokenStore, write_token_store
from signalmine.llm.tokenizing import Vocabulary
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ROWS = [(i * 37 % 401, prose(i, i % 50)) for i in range(400)]
ROWS += [(2**62, prose("long", 150_000)), *[(500, "a hot row")] * 200, *EDGE_CASE_ROWS]
ROWS += [(450, "<|startoftext|>a <|endoftext|> b")]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, STORE_TOKENIZER, 1)


@pytest.fixture(scope="module")
def folder(salting_spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("store")
    docs = with_conflicting_columns(make_texts_df(salting_spark, ROWS))
    write_token_store(
        docs, vocabulary, path.as_uri(), shard_tokens=2000, keys_per_part=3
    )
    return path


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 257, 40_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    first_hashes, second_hashes = np.random.default_rng(n_keys).integers(
        0, 2**64, (2, n_keys), np.uint64
    )
    pilots = perfect_hash.find_pilots(first_hashes, second_hashes)[
        perfect_hash.compute_buckets(first_hashes, n_keys)
    ]
    assert sorted(
        perfect_hash.compute_slots(first_hashes, second_hashes, pilots, n_keys)
    ) == list(range(n_keys))


def test_fetch_returns_all_rows_with_correct_offsets(spark, folder):
    store = TokenStore.open(str(folder))
    fetched = store.fetch(store.keys(spark)).orderBy("start").collect()
    expected = [
        (i, tuple(brute_force.tokenize(STORE_TOKENIZER, text))) for i, text in ROWS
    ]
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in fetched
    ]
    assert Counter(actual) == Counter(expected)

    keys = [(row.doc_id is None, row.doc_id or 0, row.occurrence) for row in fetched]
    assert keys == sorted(set(keys))
    starts = list(accumulate((row.n_tokens for row in fetched), initial=0))
    assert [row.start for row in fetched] == starts[:-1]
    shards = sorted((folder / "tokens").iterdir())
    assert len(shards) > 5
    stored = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert stored.tolist() == [token for _, ids in actual for token in ids]


def test_point_lookups_work_without_spark(folder):
    store = TokenStore.open(str(folder))
    for doc_id, text in ROWS[:401]:
        assert store.get(doc_id).tolist() == brute_force.tokenize(STORE_TOKENIZER, text)
    assert store.get(9001).tolist() == [1] and store.get(None, 1) is not None
    assert store.get(500, 199) is not None and store.get(500, 200) is None
    assert all(store.get(unknown_id) is None for unknown_id in range(1000, 2000))


def test_fetch_skips_unknown_keys_and_preserves_duplicates(spark, folder):
    keys = spark.createDataFrame([(37,), (37,), (777,), (74,)], "doc_id long")
    fetched = TokenStore.open(str(folder)).fetch(with_conflicting_columns(keys))
    assert sorted(row.doc_id for row in fetched.collect()) == [37, 37, 74]


def test_rejects_overwrite_and_detects_truncated_shard(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([("a/b", "some words")], "doc_id string, text string")
    store = write_token_store(docs, vocabulary, str(tmp_path))
    assert store.get("a/b").tolist() == brute_force.tokenize(
        STORE_TOKENIZER, "some words"
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, vocabulary, str(tmp_path))
    # Truncate the shard to simulate corruption.
    next((tmp_path / "tokens").iterdir()).write_bytes(b"\0\0")
    with pytest.raises(OSError, match="shorter"):
        store.get("a/b")


def test_task_failure_mid_shard_does_not_corrupt_store(spark, vocabulary, tmp_path):
    def flaky_encode(texts):
        if b"last" in texts.to_pylist() and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up failure")
        return vocabulary.encode(texts)

    rows = [*((i, prose(i, 100)) for i in range(9)), (9, "last")]
    flaky_vocab = SimpleNamespace(encode=flaky_encode, id_bytes=vocabulary.id_bytes)
    store = write_token_store(
        make_texts_df(spark, rows), flaky_vocab, str(tmp_path), shard_tokens=4000
    )
    expected = [brute_force.tokenize(STORE_TOKENIZER, text) for _, text in rows]
    assert list(tmp_path.glob("tokens/*.draft"))
    assert [store.get(doc_id).tolist() for doc_id, _ in rows] == expected
    stored_bytes = sum(shard.stat().st_size for shard in tmp_path.glob("tokens/*.bin"))
    assert stored_bytes == 2 * sum(map(len, expected))


def test_empty_input_creates_empty_store(spark, vocabulary, tmp_path):
    store = write_token_store(make_texts_df(spark, []), vocabulary, str(tmp_path))
    assert store.fetch(store.keys(spark)).count() == 0 and store.get(1) is None


def test_sample_documents_round_trip(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        brute_force.read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = brute_force.tokenize(STORE_TOKENIZER, text)
        expected.append((doc_id, start, len(ids), brute_force.crc(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_relative_path_with_special_characters_resolves_as_in_spark(
    spark, vocabulary, tmp_path
):
    store_dir = tmp_path / "a b%20#é"
    relative_path = os.path.relpath(
        store_dir, spark._jvm.System.getProperty("user.dir")
    )
    store = write_token_store(
        make_texts_df(spark, [(1, "some words")]), vocabulary, relative_path
    )
    assert (
        os.listdir(tmp_path) == [store_dir.name] and (store_dir / "store.json").exists()
    )
    assert store.fetch(store.keys(spark)).count() == 1
    assert (
        TokenStore.open(os.path.relpath(store_dir)).get(1).tolist()
        == store.get(1).tolist()
    )


def test_hadoop_schemes_are_translated_or_fail_fast(spark, vocabulary):
    expected_uris = {
        "s3a://bucket/a b": "s3://bucket/a%20b",
        "hdfs://names.example:8020/x": "hdfs://names.example:8020/x",
        "gs://bucket": "gs://bucket",
        "file:/x/50%": "file:///x/50%25",
    }
    assert {
        path: shared_files.to_arrow_uri(path) for path in expected_uris
    } == expected_uris
    assert (
        shared_files.locate("wasbs://box@madeup.blob.core.windows.net/a b")[1]
        == "box/a b"
    )
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read')) AS text"
    )
    with pytest.raises(ValueError, match="tasks cannot open"):
        write_token_store(unreadable_df, vocabulary, "ftp://files.example/store")
