"""Training and evaluation helpers shared by all supervised models.

A model folder is write-once: ``model`` holds the fitted Spark ML model and ``quality.json`` holds its
test set metrics.
"""

import json
import logging
from collections.abc import Iterable, Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.numbers import finite_or_null
from barforge.functions.rows import null_to_zero
from barforge.runtime import materialize_with_metrics
from barforge.sources.filesystem import create_text, read_text

log = logging.getLogger(__name__)


def feature_array(features: Iterable[Column]) -> Column:
    """Build the ``features`` array column, replacing null and non-finite values with zero."""
    return F.array(
        *[null_to_zero(finite_or_null(feature.cast("double"))) for feature in features]
    ).alias("features")


def vectorize_features(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("features", array_to_vector(F.col("features")))


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, folder: str
) -> Model | None:
    """Fit on ``features`` and ``label``, then save and reload the model. Return None if ``train_df`` is empty."""
    if train_df.isEmpty():
        log.warning(
            "There are no training examples, so no model is saved in %s.", folder
        )
        return None
    model = estimator.fit(
        vectorize_features(train_df).withColumn("label", F.col("label").cast("double"))
    )
    model.save(f"{folder}/model")
    return type(model).load(f"{folder}/model")


def fit_and_predict_probability(
    train_df: DataFrame, test_df: DataFrame, folder: str
) -> DataFrame:
    """Fit a logistic regression and return ``test_df`` with the predicted ``probability`` that ``label`` is true."""
    model = fit_and_save(
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4), train_df, folder
    )
    if model is None:
        scored_df = test_df.withColumn("probability", F.lit(0.5))
    else:
        scored_df = model.transform(vectorize_features(test_df))
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    scored_df, (num_examples, num_positives) = materialize_with_metrics(
        scored_df.select(*test_df.columns, "probability").drop("features"),
        F.count("label"),
        F.count_if("label"),
    )

    labelled_df = scored_df.select(
        "probability", F.col("label").cast("double")
    ).dropna()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled_df) if 0 < num_positives < num_examples else None
    save_quality_metrics(
        scored_df.sparkSession,
        folder,
        {"examples": num_examples, "positives": num_positives, "area_under_roc": auc},
    )
    return scored_df


def save_quality_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
) -> None:
    log.info("Held-out quality of %s: %s", folder, metrics)
    create_text(spark, f"{folder}/quality.json", json.dumps(metrics))


def read_quality_metrics(spark: SparkSession, folder: str) -> dict[str, float | None]:
    return json.loads(read_text(spark, f"{folder}/quality.json"))
