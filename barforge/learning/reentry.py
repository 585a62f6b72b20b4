"""Predict whether a close outside its Bollinger Bands re-enters them on the next bar."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.indicators import BAND_LENGTH, BAND_WIDTH, band_side
from barforge.functions.numbers import clip, finite_or_null
from barforge.learning.training import fit_and_predict_probability, feature_array
from barforge.models.layers import (
    has_full_frame,
    rolling_stddev,
    rolling_mean,
    with_indicators,
)
from barforge.operators.series import date_ordered_window, lag_by_date, trailing
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY

# A close lies exactly on its own band when its z-score against the previous 19 closes has this magnitude.
_BAND_EDGE_STDDEVS = (
    BAND_WIDTH * (BAND_LENGTH / (BAND_LENGTH - 1 - BAND_WIDTH**2)) ** 0.5
)
_FEATURE_LIMIT = 5.0


def build_reentry_examples(bars: DataFrame) -> DataFrame:
    """Build one example per close outside its bands. Its ``label`` becomes known on ``label_date``.

    The next bar's window retains 19 known closes, so the price at which it would cross the band is already known.
    The main feature is the distance to that price, scaled by the mean absolute daily price change.
    """
    close = finite_or_null(F.col("close_price"))
    mean_abs_change = F.col("step")
    volatility = F.col("volatility")
    breakout_direction = F.signum(F.col("percent_b") - 0.5)
    reentry_distance = breakout_direction * (
        close - F.col("kept_mean")
    ) - _BAND_EDGE_STDDEVS * F.col("kept_deviation")
    features = [
        F.try_divide(reentry_distance, mean_abs_change),
        F.try_divide(reentry_distance, volatility),
        F.try_divide(breakout_direction * F.col("move"), mean_abs_change),
        F.try_divide(mean_abs_change, volatility),
        F.abs(F.col("percent_b") - 0.5),
    ]
    clipped_features = [clip(feature, _FEATURE_LIMIT) for feature in features]
    return (
        with_indicators(bars)
        .withColumns(
            {
                "kept_mean": rolling_mean(BAND_LENGTH - 1),
                "kept_deviation": rolling_stddev(BAND_LENGTH - 1),
                "move": close - lag_by_date(close),
                "is_outside": has_full_frame() & band_side().isNotNull(),
            }
        )
        .withColumns(
            {
                "step": F.avg(F.abs("move")).over(trailing(BAND_LENGTH)),
                "label": ~F.lead("is_outside").over(date_ordered_window()),
                "label_date": F.lead("trade_date").over(date_ordered_window()),
            }
        )
        .filter("is_outside")
        .select(
            *BAR_KEY,
            "percent_b",
            "label",
            "label_date",
            feature_array(clipped_features)
        )
    )


def predict_reentry(bars: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on examples whose labels were known before ``cutoff``, and score every example from that date on."""
    examples_df = materialize(build_reentry_examples(bars))
    train_df = examples_df.filter(F.col("label_date") < cutoff)
    holdout_df = examples_df.filter(F.col("trade_date") >= cutoff)
    scored_df = fit_and_predict_probability(train_df, holdout_df, folder)
    return scored_df.select(
        *BAR_KEY, "percent_b", "probability", F.col("label").alias("reentered")
    )
