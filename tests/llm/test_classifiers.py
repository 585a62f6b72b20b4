"""Tests for the language and toxicity classifiers, evaluated on held-out data."""

import random

import numpy as np
from pyspark.sql import functions as F

from barforge.llm import queries
from barforge.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from barforge.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparing import assert_same_rows, records
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents

EXAMPLES_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_predicts_held_out_languages_without_label_leakage(
    spark, docs, corpus_dir, tmp_path
):
    predictions_df = queries.predicted_languages(spark, corpus_dir)
    rows = records(predictions_df.join(docs.select("doc_id", "lang", "text"), "doc_id"))
    assert (
        np.mean(
            [
                row["lang_pred"] == row["lang"]
                for row in rows
                if row["held_out"] and row["doc_id"] < 9000
            ]
        )
        > 0.97
    )
    for row in rows:
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        ) and 0 <= row["score"] <= 1
    mislabelled_df = docs.withColumn(
        "lang", F.when(queries.held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.predicted_languages(spark, str(tmp_path)), predictions_df)


def test_language_model_prefers_known_words_and_backs_off_for_unknown_words(spark):
    examples = [
        (1, "kalimba kalimbo kalimbi same", "aa"),
        (2, "kalim zorrot zorrut same", "bb"),
        (3, "qqq", None),
    ]
    model = fit_language_model(
        spark.createDataFrame(examples, EXAMPLES_SCHEMA), sample_bytes=1
    )
    docs = documents(
        spark,
        ["KALIM", "kalimbu", "xxzxx", "same", "語", "42", "kalim", "kalim"],
        [*range(6), None, None],
    )
    predictions = (
        identify_languages(docs, model).orderBy(F.asc_nulls_last("doc_id")).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "bb",
        "aa",
        "bb",
        "aa",
        "aa",
        "und",
        "bb",
        "bb",
    ]
    assert [row.score for row in predictions[3:6]] == [0.5, 0.5, 0.0]
    assert filter_by_language(docs, model, ["aa"], min_score=0.9).collect() == [
        (1, "kalimbu")
    ]


def test_language_model_respects_max_entries_and_handles_empty_training_set(
    spark, docs
):
    assert 0 < fit_language_model(docs, max_entries=240).entries.num_rows <= 240
    model = fit_language_model(docs.limit(0))
    test_df = documents(spark, ["text", "42"])
    assert collect_by_id(identify_languages(test_df, model), "lang_pred") == {
        0: "und",
        1: "und",
    }
    assert filter_by_language(test_df, model).collect() == [(0, "text")]


def test_toxicity_model_has_high_f1_on_held_out_documents(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        scored_df.filter("held_out").select("predicted", "toxic").collect()
    ).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.95


def test_learns_term_interactions_when_no_single_term_is_predictive(spark):
    # Synthetic vocabulary: each of the two names is toxic only when it co-occurs with its matching group.
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(3000):
        name, group = rng.randrange(2), rng.randrange(2)
        texts.append(
            " ".join(
                [
                    f"name{name}",
                    *[f"filler{rng.randrange(300)}" for _ in range(30)],
                    f"group{group}",
                ]
            )
        )
        labels.append((doc_id, int(name == group)))
    docs = documents(spark, texts)
    scores = collect_by_id(
        score_toxicity(
            docs,
            fit_toxicity_model(
                docs, spark.createDataFrame(labels[:2000], LABELS_SCHEMA)
            ),
        ),
        "score",
    )
    assert (
        np.mean([(scores[doc_id] > 0.5) == toxic for doc_id, toxic in labels[2000:]])
        > 0.97
    )


def test_learns_interaction_between_rare_neutral_term_and_predictive_term(spark):
    # Synthetic vocabulary: the insult is toxic only when it co-occurs with a group. The rare group appears in 1% of
    # the texts, which have the same toxicity rate as the rest, and it is less frequent than the 600 filler terms.
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(16_000):
        is_rare = doc_id % 100 == 0
        group = "rare" if is_rare else rng.choice(["usual", ""])
        insult = (
            "jerk" if (doc_id % 400 == 0 if is_rare else rng.random() < 0.5) else ""
        )
        texts.append(
            " ".join([insult, *[f"f{rng.randrange(600)}" for _ in range(20)], group])
        )
        labels.append((doc_id, int(bool(insult and group))))
    docs = documents(spark, texts)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    test_df = documents(
        spark, ["jerk f1 f2 rare", "jerk f1 f2 usual", "f1 f2 rare", "jerk f1 f2"]
    )
    for model in fit_toxicity_model(docs, labels), fit_toxicity_model(
        docs, labels, max_terms=64
    ):
        scores = collect_by_id(score_toxicity(test_df, model), "score")
        assert [scores[doc_id] > 0.5 for doc_id in range(4)] == [
            True,
            True,
            False,
            False,
        ], scores


def test_edge_case_rows_get_valid_toxicity_scores(spark, corpus_dir):
    scores = collect_by_id(queries.toxicity_scores(spark, corpus_dir), "score")
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[9000] == scores[9001]
        and max(scores[9000 + i] for i in range(len(EDGE_CASE_TEXTS))) < 0.3
    )


def test_toxicity_handles_conflicting_labels_duplicates_and_empty_input(spark):
    docs = documents(
        spark,
        ["bad", "bad", "bad one", "fine", "fine one", None],
        [1, 1, 2, 3, 4, None],
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 1), (3, 0), (4, 0)], LABELS_SCHEMA
    )
    scored_rows = (
        score_toxicity(docs, fit_toxicity_model(docs, labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score > 0.5 for row in scored_rows[1:]] == [
        True,
        True,
        True,
        False,
        False,
    ]
    untrained_model = fit_toxicity_model(docs.limit(0), labels.limit(0))
    assert (
        max(collect_by_id(score_toxicity(docs, untrained_model), "score").values())
        < 0.3
    )
    assert score_toxicity(docs.limit(0), untrained_model).count() == 0


def test_single_noisy_label_does_not_flag_duplicated_text_as_toxic(spark):
    docs = documents(spark, ["bad a", "bad b", "fine a", *["fine b"] * 9])
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id in (0, 1, 5))) for doc_id in range(12)], LABELS_SCHEMA
    )
    assert (
        collect_by_id(score_toxicity(docs, fit_toxicity_model(docs, labels)), "score")[
            5
        ]
        < 0.3
    )
