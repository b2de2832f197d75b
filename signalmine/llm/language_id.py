"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy, in bits per character. It is
rejected if that value is still far above what is typical for the language. Rejection thresholds are
calibrated on held-out labelled texts.

Models are not pruned. Small models are broadcast; larger ones are stored as shards that tasks read.
In both cases, texts are scored within their partition without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from signalmine.llm import tasks
from signalmine.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    estimate_weights,
)
from signalmine.llm.model_shards import ModelShards
from signalmine.scratch import materialize_and_count
from signalmine.session import get_broadcast_threshold

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_BYTES_PER_NGRAM = 24
_BYTES_PER_LOOKUP = 16 << 20
# Below roughly this many characters, sampling noise affects cross-entropy more than style does.
_SHORT_TEXT_LENGTH = 100
_PREDICTION_SCHEMA = "struct<lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean>"


class _NgramBatch(NamedTuple):
    """The concatenated, dictionary-encoded n-grams of a batch of texts, with the count per text."""

    distinct: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NgramBatch:
        ngrams, lengths = extract_char_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        return cls(encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), lengths)

    def cross_entropies(self, models: list[CharacterModel]) -> np.ndarray:
        """Return bits per symbol, indexed by (model, text), skipping texts with no n-grams."""
        lengths = self.lengths[self.lengths > 0]
        indices = self.places.astype(np.intp)
        offsets = np.cumsum(lengths) - lengths
        bits_by_model = (model.bits(self.distinct).take(indices) for model in models)
        return (
            np.array([np.add.reduceat(bits, offsets) for bits in bits_by_model])
            / lengths
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their rejection thresholds.

    ``limits`` maps each calibrated language to (median cross-entropy, maximum excess), in bits.
    """

    models: dict[str, CharacterModel] | ModelShards
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def languages(self) -> list[str]:
        """The trained languages, in alphabetical order."""
        return (
            self.models.languages
            if isinstance(self.models, ModelShards)
            else list(self.models)
        )

    def decide(self, docs: DataFrame) -> DataFrame:
        """Return (row, decision), pairing each input row with its prediction from :meth:`judge`."""
        broadcast_identifier = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return broadcast_identifier.value.judge(texts)

        prediction = tasks.apply_kernel(
            predict_batch,
            _PREDICTION_SCHEMA,
            tasks.to_utf8_bytes("text"),
            limit=_BYTES_PER_LOOKUP,
        )
        return docs.select(struct("*").alias("row"), prediction.alias("decision"))

    def judge(self, texts: pa.Array) -> pa.Array:
        """Compute the output columns of :func:`identify_language` for a batch of UTF-8 texts."""
        batches = [
            _NgramBatch.of(texts[chunk])
            for chunk in tasks.slice_by_size(pc.binary_length(texts))
        ]
        if not isinstance(self.models, ModelShards):
            models = list(self.models.values())
        else:
            required_ngrams = np.concatenate([batch.distinct for batch in batches])
            models = self.models.models_for(required_ngrams) if self.languages else []
        return pa.concat_arrays([self._decisions(batch, models) for batch in batches])

    def _decisions(self, batch: _NgramBatch, models: list[CharacterModel]) -> pa.Array:
        lengths = batch.lengths
        scorable = (lengths > 0) & bool(models)
        best_index = np.full(len(lengths), len(models))
        score = np.zeros(len(lengths))
        min_entropy = np.zeros(len(lengths))
        rejected = lengths == 0
        if scorable.any():
            entropies = batch.cross_entropies(models)
            best_index[scorable], min_entropy[scorable] = entropies.argmin(
                axis=0
            ), entropies.min(axis=0)
            score[scorable] = 1 / np.exp2(
                (min_entropy[scorable] - entropies) * np.sqrt(lengths[scorable])
            ).sum(axis=0)
            thresholds = np.array(
                [self.limits.get(lang, (0, np.inf)) for lang in self.languages]
            )
            median, max_excess = thresholds[best_index[scorable]].T
            rejected[scorable] = (
                _excess_cross_entropy(min_entropy[scorable], median, lengths[scorable])
                > max_excess
            )
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [
                predicted_langs,
                score,
                pa.array(min_entropy, mask=~scorable),
                lengths,
                rejected,
            ],
            ["lang_pred", "score", "cross_entropy", "n_symbols", "rejected"],
        )


def train_language_identifier(
    labelled_docs: DataFrame,
    broadcast_grams: int | None = None,
    false_rejection: float = 0.001,
    margin: float = 2.0,
) -> LanguageIdentifier:
    """Train an identifier on all (text, lang) rows that have a label and at least one letter.

    N-grams are counted over the whole table, without pruning. With at most ``broadcast_grams``
    n-grams (by default, as many as fit the session's broadcast threshold), models are estimated in
    memory. Otherwise they are estimated in Spark and written to the shared folder. Both paths
    produce the same scores.

    A tenth of the texts, selected by hash, is held out to calibrate rejection thresholds against
    models fitted on the rest. Each language's threshold is the ``1 - false_rejection`` quantile of
    the excess over its median cross-entropy, plus ``margin / sqrt(n)`` bits for ``n`` held-out
    texts to allow for small samples. A language without calibration texts rejects nothing.

    Duplicate rows are counted each time, empty input yields an identifier with no languages, and
    other columns are ignored.
    """
    examples = labelled_docs.filter(isnotnull("lang") & isnotnull("text")).select(
        col("lang").cast("string"),
        (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias("calibrates"),
        "text",
    )
    counts, n_ngrams = materialize_and_count(_count_ngrams(examples), "gram-counts")
    if broadcast_grams is None:
        broadcast_grams = (
            get_broadcast_threshold(labelled_docs.sparkSession) // _BYTES_PER_NGRAM
        )
    can_broadcast = n_ngrams <= broadcast_grams
    calibration_identifier = _fit_identifier(counts, "n_fitting", can_broadcast)
    thresholds = _calibrate_thresholds(
        examples.filter("calibrates"), calibration_identifier, false_rejection, margin
    )
    return replace(_fit_identifier(counts, "n", can_broadcast), limits=thresholds)


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add lang_pred, score, cross_entropy, n_symbols and rejected, computed from ``text`` only.

    ``score`` is the predicted language's normalized likelihood, using the square root of the text's
    length as its effective length. Ties are broken alphabetically.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. If the
    identifier has no languages, other texts are also ``und`` but are not rejected. Long texts are
    not truncated. Every row is returned, and empty input yields empty output. Other columns pass
    through unless they share a name with one of the five output columns.
    """
    predictions = identifier.decide(docs)
    row = col("row")
    for name in predictions.schema["decision"].dataType.names:
        row = row.withField(name, col("decision")[name])
    return predictions.select(row.alias("row")).select("row.*")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that :func:`identify_language` rejects, preserving all input columns."""
    return identifier.decide(docs).filter(~col("decision.rejected")).select("row.*")


def _excess_cross_entropy(
    cross_entropy: np.ndarray, median: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return the bits per character above the median, scaled down for short texts."""
    return (cross_entropy - median) / np.sqrt(1 + _SHORT_TEXT_LENGTH / length)


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Return (lang, gram, n, n_fitting), where ``n_fitting`` excludes the calibration texts."""

    def count_batches(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            groups = pa.table(batch).group_by(["lang", "calibrates"], use_threads=False)
            groups = groups.aggregate([("text", "list")])
            for lang, is_holdout, texts in zip(*groups.columns):
                for chunk in tasks.slice_by_size(pc.binary_length(texts.values)):
                    ngrams, counts = np.unique(
                        extract_char_ngrams(texts.values[chunk])[0], return_counts=True
                    )
                    labels = [
                        pa.repeat(label, len(ngrams)) for label in (lang, is_holdout)
                    ]
                    columns = [*labels, ngrams.view(np.int64), counts]
                    yield pa.record_batch(columns, ["lang", "calibrates", "gram", "n"])

    partial_counts = tasks.map_batches(
        examples.withColumn("text", tasks.to_utf8_bytes("text")),
        count_batches,
        "lang string, calibrates boolean, gram long, n long",
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"),
        F.sum(when(col("calibrates"), 0).otherwise(col("n"))).alias("n_fitting"),
    )


def _fit_identifier(
    counts: DataFrame, count_col: str, can_broadcast: bool
) -> LanguageIdentifier:
    nonzero_counts = counts.select("lang", "gram", col(count_col).alias("n")).filter(
        col("n") > 0
    )
    if not can_broadcast:
        return LanguageIdentifier(ModelShards.store(estimate_weights(nonzero_counts)))
    counts_by_lang = _split_by_language(nonzero_counts.toArrow(), "gram", "n").items()
    return LanguageIdentifier(
        {
            lang: CharacterModel.estimate(ngrams.view(np.uint64), n)
            for lang, (ngrams, n) in counts_by_lang
        }
    )


def _calibrate_thresholds(
    holdout: DataFrame,
    identifier: LanguageIdentifier,
    false_rejection: float,
    margin: float,
) -> dict[str, tuple[float, float]]:
    """Compute per-language rejection thresholds from a histogram of cross-entropy and length.

    Only the histogram is collected, and its size does not depend on the row count.
    """
    predictions = identifier.decide(holdout).select("row.lang", "decision")
    histogram = predictions.groupBy(
        when(col("lang") == col("decision.lang_pred"), col("lang")).alias("lang"),
        F.round("decision.cross_entropy", 2).alias("cost"),
        F.pow(2, F.round(log2("decision.n_symbols"))).alias("length"),
    )
    histogram = _split_by_language(
        histogram.count().toArrow().drop_null(), "cost", "length", "count"
    )
    thresholds = {}
    for lang, (cross_entropy, length, counts) in histogram.items():
        median = np.quantile(cross_entropy, 0.5, weights=counts, method="inverted_cdf")
        excess = _excess_cross_entropy(cross_entropy, median, length)
        max_excess = np.quantile(
            excess, 1 - false_rejection, weights=counts, method="inverted_cdf"
        )
        thresholds[lang] = (
            float(median),
            float(max_excess + margin / np.sqrt(counts.sum())),
        )
    return thresholds


def _split_by_language(table: pa.Table, *columns: str) -> dict[str, list[np.ndarray]]:
    return {
        lang: [
            table[name].filter(pc.equal(table["lang"], lang)).to_numpy()
            for name in columns
        ]
        for lang in sorted(table["lang"].unique().to_pylist())
    }
