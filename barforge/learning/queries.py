"""Named queries that fit a model and return its output. ``model_dir`` must be a new path and defaults to scratch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barforge.defaults import TRAINING_CUTOFF
from barforge.learning.factors import compute_pca_loadings
from barforge.learning.faults import (
    classify_faults,
    draw_review_sample,
    score_anomalies,
)
from barforge.learning.garch import fit_garch_models
from barforge.learning.neighbours import find_similar_series
from barforge.learning.reentry import predict_reentry
from barforge.learning.regimes import assign_regimes
from barforge.learning.volatility import forecast
from barforge.runtime import new_scratch_path
from barforge.sources.inputs import read_input, read_inputs


def forecast_volatility(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each symbol's volatility over its next ten bars, alongside the realized volatility."""
    return forecast(
        _published(spark, data_dir),
        cutoff,
        model_dir or new_scratch_path(spark, "model"),
    )


def predict_band_reentry(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a close outside its Bollinger Bands re-enters them on the next bar."""
    return predict_reentry(
        _published(spark, data_dir),
        cutoff,
        model_dir or new_scratch_path(spark, "model"),
    )


def classify_bad_bars(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a raw bar is faulty, training on analyst labels for earlier bars."""
    raw_df, reviews_df = read_inputs(spark, data_dir, "raw_bars", "bar_reviews")
    return classify_faults(
        raw_df, reviews_df, cutoff, model_dir or new_scratch_path(spark, "model")
    )


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all raw bars by anomaly score relative to their symbol and the product's other contracts."""
    return score_anomalies(*read_inputs(spark, data_dir, "raw_bars", "instruments"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of raw bars, stratified by symbol, for analyst review."""
    return draw_review_sample(read_input(spark, data_dir, "raw_bars"))


def volatility_regimes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each symbol-month to one of four market regimes, from low to high volatility."""
    return assign_regimes(
        _published(spark, data_dir), model_dir or new_scratch_path(spark, "model")
    )


def commodity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loadings on the three principal components that explain the most variance in commodity returns."""
    return compute_pca_loadings(
        *read_inputs(spark, data_dir, "published_bars", "instruments")
    )


def fit_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each series with enough history and forecast its next-bar volatility."""
    return fit_garch_models(_published(spark, data_dir))


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by returns, for use as proxies and hedges."""
    return find_similar_series(_published(spark, data_dir))


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "published_bars")
