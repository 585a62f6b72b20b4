"""Volatility forecasting from several lookback windows (a HAR model, after Corsi 2009)."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barforge.functions.rows import alias_columns
from barforge.learning.training import (
    vectorize_features,
    feature_array,
    fit_and_save,
    save_quality_metrics,
)
from barforge.operators.series import (
    date_ordered_window,
    compute_clipped_log_returns,
    position,
    so_far,
    trailing,
)
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY

HORIZON = 10
WARM_UP = 20
LOOKBACKS = (5, 10, 20, 60)


def build_volatility_examples(bars: DataFrame) -> DataFrame:
    """Build one example per return once the warm-up is complete. Its ``label`` becomes known on ``label_date``."""
    daily_return = F.col("day_return")

    def root_mean_square(window: WindowSpec) -> Column:
        return F.sqrt(F.avg(daily_return * daily_return).over(window))

    # Mean absolute returns are more robust to a single price jump than mean squared returns.
    mean_abs_returns = {
        f"size_{lookback}": F.avg(F.abs(daily_return)).over(trailing(lookback))
        for lookback in LOOKBACKS
    }
    features = {
        **mean_abs_returns,
        "size_so_far": F.avg(F.abs(daily_return)).over(so_far()),
        "long_run": root_mean_square(so_far()),
    }
    return (
        compute_clipped_log_returns(bars)
        .withColumns(
            {
                **features,
                "position": position(),
                "recent": root_mean_square(trailing(HORIZON)),
                "coming": root_mean_square(
                    date_ordered_window().rowsBetween(1, HORIZON)
                ),
                "label_date": F.lead("trade_date", HORIZON).over(date_ordered_window()),
            }
        )
        .filter(F.col("position") >= WARM_UP)
        .withColumn("label", F.when(F.col("label_date").isNotNull(), F.col("coming")))
        .select(
            *BAR_KEY,
            "recent",
            "label",
            "label_date",
            feature_array(map(F.col, features)),
        )
    )


def forecast(bars: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on labels known before ``cutoff`` and forecast volatility for every example on or after that date.

    Falls back to recent volatility if there is no training data. The saved metrics also use it as a baseline.
    """
    examples_df = materialize(build_volatility_examples(bars))
    test_df = examples_df.filter(F.col("trade_date") >= cutoff)
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    model = fit_and_save(
        estimator, examples_df.filter(F.col("label_date") < cutoff), folder
    )
    scored_df = (
        model.transform(vectorize_features(test_df))
        if model
        else test_df.withColumn("prediction", F.col("recent"))
    )
    scored_df = scored_df.withColumn("forecast", F.greatest("prediction", F.lit(0.0)))

    rmse_exprs = {
        f"{name}_rmse": F.sqrt(F.avg((F.col(name) - F.col("label")) ** 2))
        for name in ("forecast", "recent")
    }
    metrics = scored_df.agg(
        F.count("label").alias("examples"), *alias_columns(rmse_exprs)
    ).first()
    save_quality_metrics(bars.sparkSession, folder, metrics.asDict())
    return scored_df.select(*BAR_KEY, "forecast", F.col("label").alias("realized"))
