import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from signalmine.llm import model_shards, queries
from signalmine.llm.kneser_ney import CharacterModel, extract_char_ngrams
from signalmine.llm.language_id import (
    drop_rejected,
    identify_language,
    train_language_identifier,
)
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, measure_shuffle_write

TRAINED_LANGUAGES = ("aa", "bb", "cc")


def extract_ngrams(*texts: str) -> np.ndarray:
    return extract_char_ngrams(pa.array([text.encode() for text in texts]))[0]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(i, 5 + i, lang), lang) for lang in TRAINED_LANGUAGES for i in range(120)
    ]
    rows += [(None, "aa"), ("", "zz"), (prose(0, 500, "dd"), None)]
    return train_language_identifier(
        with_conflicting_columns(make_labelled_df(spark, rows))
    )


def test_bit_costs_match_reference_kneser_ney_recursion():
    def extract_reference_ngrams(text):
        padded = f"^^ {text} "
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    train_text = prose(0, 60, "cc")
    test_text = prose(1, 8, "cc") + " unseen"
    counts = {4: Counter(extract_reference_ngrams(train_text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2.0**-16
        order_counts = counts[len(ngram)]
        backoff_prob = compute_probability(ngram[1:])
        n1, n2 = (sum(n == k for n in order_counts.values()) for k in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return backoff_prob
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    model = CharacterModel.estimate(
        *np.unique(extract_ngrams(train_text), return_counts=True)
    )
    expected = [
        -math.log2(compute_probability(ngram))
        for ngram in extract_reference_ngrams(test_text)
    ]
    assert model.bits(extract_ngrams(test_text)) == pytest.approx(expected, abs=1e-5)


def test_probabilities_sum_to_one_for_each_context():
    model = CharacterModel.estimate(
        *np.unique(extract_ngrams(prose(0, 200)), return_counts=True)
    )
    for ngram in extract_ngrams("tako qq"):
        continuations = (
            ngram & np.uint64(2**48 - 1) | np.arange(2**16, dtype=np.uint64) << 48
        )
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, abs=1e-5)


def test_ngrams_ignore_case_punctuation_and_adjacent_texts():
    assert list(extract_ngrams("Ab,  1 É!", "?", "c")) == [
        *extract_ngrams("ab é"),
        *extract_ngrams("c"),
    ]


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    assert list(identifier.models) == list(identifier.limits) == list(TRAINED_LANGUAGES)
    rows = [
        (prose("new", n, lang), lang)
        for lang in (*TRAINED_LANGUAGES, "dd")
        for n in (4, 40, 200_000)
    ]
    rows.append(
        ("Plain English was never among the labels, although its letters were.", "en")
    )
    for row in (
        identify_language(make_labelled_df(spark, rows), identifier)
        .drop("text")
        .collect()
    ):
        assert (
            row.rejected == (row.lang not in TRAINED_LANGUAGES)
            and row.lang_pred in TRAINED_LANGUAGES
        )
        assert row.rejected or (row.lang_pred == row.lang and 0.9 < row.score <= 1)


def test_classifies_edge_case_rows_and_preserves_columns(spark, identifier):
    docs = with_conflicting_columns(
        make_texts_df(spark, [*EDGE_CASE_ROWS, (1, prose(1, 30))])
    )
    predictions = identify_language(
        docs.withColumn("score", lit("old")), identifier
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        assert (
            all(row[name] == "mine" for name in CONFLICTING_COLUMNS)
            and 0 <= row.score <= 1
        )
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    accepted = [row[: len(docs.columns)] for row in predictions if not row.rejected]
    assert_same_rows(drop_rejected(docs, identifier), accepted)
    assert identify_language(make_texts_df(spark, []), identifier).count() == 0


def test_false_rejection_rate_matches_target(spark):
    train_df, test_df = (
        make_labelled_df(
            spark, [(prose(i, 20), "aa") for i in range(start, start + 5000)]
        )
        for start in (0, 5000)
    )
    strict_identifier = train_language_identifier(
        train_df, false_rejection=0.1, margin=0
    )
    assert drop_rejected(test_df, strict_identifier).count() / 5000 == pytest.approx(
        0.9, abs=0.04
    )


def test_breaks_ties_by_language_order(spark):
    tied_identifier = train_language_identifier(
        make_labelled_df(spark, [("same", "y"), ("same", "x")])
    )
    prediction = identify_language(
        make_texts_df(spark, [(1, "same")]), tied_identifier
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("x", 0.5)


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    empty_identifier = train_language_identifier(make_labelled_df(spark, []))
    predictions = identify_language(
        make_texts_df(spark, [(1, "word"), (2, "12")]), empty_identifier
    )
    expected = [(1, "und", False), (2, "und", True)]
    assert_same_rows(predictions.select("doc_id", "lang_pred", "rejected"), expected)


def test_retains_over_a_million_ngrams_without_dropping_rare_language(spark):
    # Synthetic text made of random CJK ideographs.
    code_points = np.random.default_rng(0).integers(0x4E00, 0x4E00 + 100, 1_100_000)
    train_texts = {"zh": "".join(map(chr, code_points)), "bb": prose(0, 100, "bb")}
    assert len(np.unique(extract_ngrams(train_texts["zh"]))) > 1_000_000
    rows = [(text, lang) for lang, text in train_texts.items()]
    large_identifier = train_language_identifier(make_labelled_df(spark, rows))
    expected = []
    for text, lang in rows:
        model = CharacterModel.estimate(
            *np.unique(extract_ngrams(text), return_counts=True)
        )
        expected.append(
            (text[:500], lang, float(model.bits(extract_ngrams(text[:500])).mean()))
        )
    predictions = identify_language(
        make_labelled_df(spark, [row[:2] for row in expected]), large_identifier
    )
    assert_same_rows(predictions.select("text", "lang_pred", "cross_entropy"), expected)


@pytest.mark.parametrize("languages", [TRAINED_LANGUAGES, ()])
def test_sharded_and_broadcast_models_give_identical_predictions(
    salting_spark, monkeypatch, languages
):
    monkeypatch.setattr(model_shards, "WEIGHTS_PER_SHARD", 100)
    train_rows = [
        (f"{prose(i, 5 + i, lang)} 語한", lang) for lang in languages for i in range(40)
    ]
    test_rows = [
        (i, prose("new", 9 * i, lang))
        for lang in (*TRAINED_LANGUAGES, "dd")
        for i in range(1, 5)
    ]
    test_rows += [*EDGE_CASE_ROWS, *[(0, "tako 語한")] * 50]
    labelled_df = make_labelled_df(salting_spark, train_rows)
    broadcast = train_language_identifier(labelled_df, broadcast_grams=10**6)
    sharded = train_language_identifier(labelled_df, broadcast_grams=-1)
    assert (sharded.languages, sharded.limits) == (
        list(broadcast.models),
        broadcast.limits,
    )
    docs = with_conflicting_columns(make_texts_df(salting_spark, test_rows))
    expected = identify_language(docs, broadcast)
    assert_same_rows(identify_language(docs, sharded), expected, rel=0, floor=0)
    assert drop_rejected(make_texts_df(salting_spark, []), sharded).count() == 0


def test_sharded_models_score_texts_without_shuffle(salting_spark, tmp_path):
    labelled_df = make_labelled_df(
        salting_spark, [(prose(0, 300, lang), lang) for lang in TRAINED_LANGUAGES]
    )
    sharded = train_language_identifier(labelled_df)
    assert isinstance(sharded.models, model_shards.ModelShards)
    assert (
        measure_shuffle_write(
            salting_spark, tmp_path / "log", drop_rejected(labelled_df, sharded).collect
        )
        == 0
    )


def test_scores_and_rejections_match_reference_formulas(spark, identifier):
    texts = [
        f"{prose(n, n, 'aa')} {prose(m, m, other_lang)}"
        for other_lang in ("bb", "dd")
        for n in (0, 1, 3, 60)
        for m in (1, 2, 60)
    ]
    predictions = identify_language(
        make_texts_df(spark, list(enumerate(texts))), identifier
    ).collect()
    for row in predictions:
        ngrams = extract_ngrams(row.text)
        cross_entropies = {
            lang: model.bits(ngrams).mean() for lang, model in identifier.models.items()
        }
        best_lang = min(cross_entropies, key=cross_entropies.get)
        weights = {
            lang: 2 ** (-entropy * math.sqrt(len(ngrams)))
            for lang, entropy in cross_entropies.items()
        }
        baseline, tolerance = identifier.limits[best_lang]
        assert (row.lang_pred, row.score) == (
            best_lang,
            pytest.approx(weights[best_lang] / sum(weights.values())),
        )
        assert row.rejected == (
            cross_entropies[best_lang]
            > baseline + tolerance * math.sqrt(1 + 100 / len(ngrams))
        )
    assert {row.rejected for row in predictions} == {True, False}


def test_held_out_sample_documents_are_identified(spark, larger_dir):
    labels = dict(
        brute_force.read_table_rows(larger_dir, "documents", "doc_id", "lang")
    )
    rows = queries.document_languages(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.03
