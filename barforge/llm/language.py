"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

A known word is scored by its log frequency in each language. An unknown word gets the mean score of its longest
n-grams that occur in any language. Features unseen in a language get a fixed low frequency. This follows
Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.documents import with_small_arrow_batches
from barforge.llm.texts import Words, expand_ranges, slice_by_bytes
from barforge.operators.skew import broadcast_if_small
from barforge.runtime import materialize_with_count

UNDETERMINED = "und"
MIN_SCORE = 0.5

_WHOLE_WORD = 0
_BACKOFF_ORDERS = (_WHOLE_WORD, 5, 4, 3, 2, 1)
_UNSEEN_FREQUENCY = 1e-7
_COUNTING_SLICE_BYTES = 2 << 20
_SAMPLING_BUCKETS = 1 << 53


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``entries`` is sorted by ``feature`` and holds a ``language`` index and log-frequency ``gain``."""

    languages: list[str]
    entries: pa.Table


def fit_language_model(
    train_df: DataFrame, sample_bytes: int = 4 << 20, max_entries: int = 2_000_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where either is null or the language is ``und``.

    Each language is trained on whole texts totaling about ``sample_bytes``, sampled by a hash of id and text.
    The model keeps at most ``max_entries`` of the most frequent features, which bounds the data collected and
    broadcast.
    """
    labeled_df = train_df.select("doc_id", "text", "lang").where(
        (F.col("lang") != UNDETERMINED) & (F.col("text") != "")
    )
    labeled_df = labeled_df.withColumn(
        "draw",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS,
    )
    # Always sample the text with the lowest draw, so a language with only a few very long texts is not missed.
    sample_rate = F.greatest(
        sample_bytes / F.sum(F.octet_length("text")), F.min("draw")
    )
    rates_df, language_count = materialize_with_count(
        labeled_df.groupBy("lang").agg(sample_rate.alias("rate"))
    )
    sample_df = (
        labeled_df.join(broadcast_if_small(rates_df, language_count), "lang")
        .where("draw <= rate")
        .select("lang", "text")
    )

    window = Window.partitionBy("lang", "order")
    entries = (
        with_small_arrow_batches(sample_df)
        .mapInArrow(
            _count_features,
            "lang string, order int, feature bigint, occurrences bigint",
        )
        .groupBy("lang", "order", "feature")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn(
            "gain",
            F.log1p(
                F.col("occurrences")
                / F.sum("occurrences").over(window)
                / _UNSEEN_FREQUENCY
            ),
        )
        .withColumn(
            "place",
            F.row_number().over(window.orderBy(F.desc("occurrences"), "feature")),
        )
        .where(
            F.col("place")
            <= max_entries // (len(_BACKOFF_ORDERS) * max(language_count, 1))
        )
        .select("feature", "lang", "gain")
        .toArrow()
        .sort_by([("feature", "ascending"), ("lang", "ascending")])
    )
    language_indices, languages = pd.factorize(entries["lang"].to_pandas(), sort=True)
    return LanguageModel(
        list(languages),
        entries.drop_columns("lang").append_column(
            "language", pa.array(language_indices)
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and confidence ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties go
    to the first language in alphabetical order. Duplicate rows and rows with null ids each produce an output row.
    """
    prediction = _predict_language(docs.sparkSession, model).alias("found")
    return (
        with_small_arrow_batches(docs)
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows classified as one of ``allowed_languages`` (default: all in the model) with at least ``min_score``.

    An empty model cannot classify text, so in that case only rows without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    prediction = _predict_language(docs.sparkSession, model)
    is_allowed = prediction["lang_pred"].isin(allowed_languages or model.languages)
    return with_small_arrow_batches(docs).where(
        is_allowed & (prediction["score"] >= min_score)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    broadcast_entries = spark.sparkContext.broadcast(model.entries)
    languages = pa.array(model.languages)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(broadcast_entries.value, len(languages))
        for texts in batches:
            probabilities = np.concatenate(
                [scorer.shares(chunk) for chunk in slice_by_bytes(texts)]
            )
            fields = [
                languages.take(probabilities.argmax(axis=1)),
                pa.array(probabilities.max(axis=1)),
            ]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return F.when(_has_letter(), predict("text")).otherwise(undetermined)


class _LanguageScorer:
    def __init__(self, entries: pa.Table, language_count: int) -> None:
        features, self.languages, self.gains = (
            entries[name].to_numpy() for name in ("feature", "language", "gain")
        )
        feature_starts = np.flatnonzero(np.append(True, features[1:] != features[:-1]))
        self.features = pd.Index(features[feature_starts])
        self.bounds = np.append(feature_starts, len(features))
        self.language_count = language_count

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return softmax probabilities with one row per text and one column per language."""
        words = Words(texts, str.isalpha)
        scores = np.zeros(len(texts) * self.language_count)
        unknown_words = np.arange(len(words.rows))
        for order in _BACKOFF_ORDERS:
            word_positions, features = _extract_features(words, unknown_words, order)
            feature_indices = self.features.get_indexer(features)
            word_positions = word_positions[feature_indices >= 0]
            feature_indices = feature_indices[feature_indices >= 0]
            match_counts = np.bincount(word_positions, minlength=len(unknown_words))
            match_indices, entry_indices = expand_ranges(
                self.bounds[feature_indices], self.bounds[feature_indices + 1]
            )
            flat_indices = (
                words.rows[unknown_words[word_positions[match_indices]]]
                * self.language_count
                + self.languages[entry_indices]
            )
            scores += np.bincount(
                flat_indices,
                self.gains[entry_indices] / match_counts[word_positions[match_indices]],
                minlength=len(scores),
            )
            unknown_words = unknown_words[match_counts == 0]
        # Words in a text are not independent, so divide the scores by the square root of the word count.
        scores = (
            scores.reshape(len(texts), -1)
            / np.sqrt(np.maximum(words.per_text, 1))[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _extract_features(
    words: Words, word_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position in ``word_indices`` and hash of each feature of ``order``. N-grams include word boundaries."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    if order == _WHOLE_WORD:
        return np.arange(len(word_indices)), words.hashes(starts, ends)
    padding = min(order - 1, 1)
    word_positions, ngram_starts = expand_ranges(
        starts - padding, ends + padding - order + 1
    )
    return word_positions, words.hashes(ngram_starts, ngram_starts + order) ^ (
        order << 32
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, row_indices in (
            batch["lang"].to_pandas().to_frame("lang").groupby("lang").indices.items()
        ):
            for texts in slice_by_bytes(
                batch["text"].take(row_indices), _COUNTING_SLICE_BYTES
            ):
                words = Words(texts, str.isalpha)
                hashes = words.hashes(words.starts, words.ends)
                _, unique_indices, word_counts = np.unique(
                    hashes, return_index=True, return_counts=True
                )
                for order in _BACKOFF_ORDERS:
                    word_positions, features = _extract_features(
                        words, unique_indices, order
                    )
                    feature_indices, features = pd.factorize(features)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(features)),
                            "order": np.full(len(features), order, np.int32),
                            "feature": features,
                            "occurrences": np.bincount(
                                feature_indices, word_counts[word_positions]
                            ).astype(np.int64),
                        }
                    )
