import numpy as np
import pytest

import corpus_pipeline
from signalmine.llm.queries import PACKING_TOKENIZER
from signalmine.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    DOCUMENTS_DDL,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)

ITEM = prose("item", 20)
PASSAGE = prose("passage", 70)
CLEAN_TEXTS = {i: prose(i, 40 + i) for i in range(100)}
DEFECTIVE_TEXTS = {
    100: prose(0, 80, "dd"),
    101: CLEAN_TEXTS[7],
    102: CLEAN_TEXTS[8].upper().replace(" ", "\n"),
    103: f"{prose('before', 40)},{PASSAGE}",
    104: f"{PASSAGE};{prose('after', 40)}",
    105: PASSAGE,
    106: f"{prose('host', 50)} {ITEM}",
}


def documents(spark, rows, get_lang=lambda doc_id: None):
    records = [
        (i, text, get_lang(i), None, text and len(text) or None) for i, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_DDL).coalesce(2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        (CLEAN_TEXTS | DEFECTIVE_TEXTS).items(),
        lambda i: "aa" if i in CLEAN_TEXTS else None,
    )
    docs.write.parquet(f"{path}/documents.parquet")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_removes_injected_defects_and_packs_clean_documents_unchanged(spark, folder):
    texts = CLEAN_TEXTS | {
        i: DEFECTIVE_TEXTS[i].replace(PASSAGE, "") for i in (103, 104)
    }
    token_ids = {
        i: brute_force.tokenize(PACKING_TOKENIZER, text) for i, text in texts.items()
    }
    segments = corpus_pipeline.run(spark, folder).collect()
    assert {segment.doc_id for segment in segments} == set(texts)
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    for segment in segments:
        expected_ids = token_ids[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert np.frombuffer(segment.ids, "<u2").tolist() == expected_ids
        assert segment.ids_crc32 == brute_force.crc(expected_ids)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [9001, 9002, 9003, 9005, None]),
        ("simhash_near_dedup", [9002, 9003, 9006, None]),
        ("suffix_array_dedup", []),
        ("benchmark_decontamination", []),
    ],
)
def test_each_filter_handles_edge_case_rows(spark, folder, name, dropped):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, prose("long", 200_000))])
    filtered = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs), folder
    )
    assert filtered.dtypes == docs.dtypes
    missing = docs.collect()
    for row in filtered.collect():
        missing.remove(row)
    assert [row.doc_id for row in missing] == dropped


def test_packing_handles_edge_case_rows(spark, folder):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    segments = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    n_tokens = sum(
        len(brute_force.tokenize(PACKING_TOKENIZER, text)) for _, text in EDGE_CASE_ROWS
    )
    assert sum(segment.length for segment in segments) == n_tokens


def test_every_stage_handles_empty_input(spark, folder):
    docs = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.count() == 0
