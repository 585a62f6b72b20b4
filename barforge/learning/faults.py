"""Supervised (from analyst labels) and unsupervised detection of faulty raw bars."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.numbers import finite_or_null, sorted_median
from barforge.functions.rows import first_matching_label, alias_columns, null_to_zero
from barforge.learning.training import fit_and_predict_probability, feature_array
from barforge.operators.instruments import join_instrument_columns
from barforge.operators.series import date_ordered_window, lag_by_date, series_window
from barforge.operators.skew import with_group_aggregates, with_global_row_number
from barforge.quality.prices import MAD_TO_SIGMA, get_price_violation_conditions
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS, MIN_CLOSE, PRICE_COLUMNS

NEIGHBOUR_BARS = 5
# Minimum scale for each signal, so that a flat series does not turn every tick into an outlier.
SIGNAL_FLOORS = {
    "level": 0.005,
    "body": 0.002,
    "range": 0.002,
    "overshoot": 0.001,
    "volume": 0.2,
}
# The score for a bar that cannot be measured because its close, prices or volume are invalid.
UNMEASURABLE_SCORE = 50.0


def draw_review_sample(raw_df: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` bars per symbol (at least one), adding the inverse sampling rate as ``weight``.

    Bars are ranked by a hash of their key, so the sample is deterministic regardless of row order.
    """
    bar_count = F.count("*").over(series_window())
    hash_rank = F.row_number().over(
        series_window().orderBy(F.xxhash64(*BAR_KEY, F.lit(seed)), "trade_date")
    )
    return (
        raw_df.withColumns({"size": bar_count, "draw": hash_rank})
        .withColumn("drawn", F.ceil(F.col("size") / one_in))
        .filter(F.col("draw") <= F.col("drawn"))
        .select(
            *BAR_KEY,
            "close_price",
            "volume",
            "source",
            (F.col("size") / F.col("drawn")).alias("weight"),
        )
    )


def get_latest_review_labels(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_bad`` value of each reviewed bar as its ``label``."""
    latest_label = F.max_by("is_bad", F.struct("reviewed_at", "review_id"))
    return (
        reviews_df.filter(F.col("is_bad").isNotNull())
        .groupBy(*BAR_KEY)
        .agg(latest_label.alias("label"))
    )


def with_signals(raw_df: DataFrame) -> DataFrame:
    """Add a ``signals`` struct of scale-invariant measures of a bar's shape and deviation from neighbouring bars.

    Signals are log differences, and are null where an input is missing or not positive.
    """
    log_open, log_high, log_low, log_close = (
        F.log(finite_or_null(F.col(price))) for price in PRICE_COLUMNS
    )
    log_volume = F.log1p("volume")
    centered_window = date_ordered_window().rowsBetween(-NEIGHBOUR_BARS, NEIGHBOUR_BARS)
    signals = {
        "level": log_close - sorted_median(F.col("closes")),
        "body": log_close - log_open,
        "range": log_high - log_low,
        "overshoot": F.greatest(
            F.greatest(log_open, log_close) - log_high,
            log_low - F.least(log_open, log_close),
            F.lit(0.0),
        ),
        "volume": log_volume - sorted_median(F.col("volumes")),
    }
    window_inputs = {"closes": log_close, "volumes": log_volume}
    return (
        raw_df.withColumns(
            {
                name: F.sort_array(F.collect_list(value).over(centered_window))
                for name, value in window_inputs.items()
            }
        )
        .withColumn("signals", F.struct(*alias_columns(signals)))
        .drop(*window_inputs)
    )


def _is_unmeasurable() -> Column:
    close = finite_or_null(F.col("close_price"))
    return (
        close.isNull()
        | (close < MIN_CLOSE)
        | get_price_violation_conditions()["not_positive"]
        | (F.col("volume") < 0)
    )


def classify_faults(
    raw_df: DataFrame, reviews_df: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on labelled bars before ``cutoff``, and predict the fault probability of each bar from that date on."""
    signals = F.col("signals")
    violations = list(get_price_violation_conditions().values())
    features = [
        F.greatest(_is_unmeasurable(), *violations),
        _is_unmeasurable(),
        *violations,
        F.greatest(*[F.col(measure).isNull() for measure in MEASURE_COLUMNS]),
        F.col("close_price") == F.col("close_before"),
        # These stay near 0 for typical values and saturate at 1, since all gross errors are equally severe.
        F.tanh((signals.level / 0.5) ** 2),
        F.tanh((signals.range / 0.5) ** 2),
        F.tanh((F.greatest(signals.volume, F.lit(0.0)) / 3) ** 4),
    ]
    examples_df = materialize(
        with_signals(raw_df.withColumn("close_before", lag_by_date("close_price")))
        .select(*BAR_KEY, feature_array(features))
        .join(get_latest_review_labels(reviews_df), list(BAR_KEY), "left")
    )
    is_before_cutoff = F.col("trade_date") < cutoff
    scored_df = fit_and_predict_probability(
        examples_df.filter(is_before_cutoff & F.col("label").isNotNull()),
        examples_df.filter(~is_before_cutoff),
        model_dir,
    )
    return scored_df.select(*BAR_KEY, "probability", F.col("label").alias("is_bad"))


def score_anomalies(raw_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Rank all raw bars by anomaly score, reporting the largest contributor to each score as ``main_signal``.

    Each signal is standardized per symbol using its median and median absolute deviation, and the score is the
    Euclidean norm of these robust z-scores. A level shift is discounted to the extent that the product's other
    contracts share it on the same day.
    """
    bars_df = materialize(
        join_instrument_columns(with_signals(raw_df), instruments_df, "product").select(
            *BAR_KEY,
            "product",
            "close_price",
            _is_unmeasurable().alias("unmeasurable"),
            "signals.*",
        )
    )
    product_day_aggs = [F.sum("level").alias("total"), F.count("level").alias("quotes")]
    level = F.col("level")
    residual_level = level - F.try_divide(F.col("total") - level, F.col("quotes") - 1)

    def symbol_median(name: str) -> Column:
        return F.median(name).over(series_window())

    scales = {
        name: F.greatest(MAD_TO_SIGMA * symbol_median(name), F.lit(floor))
        for name, floor in SIGNAL_FLOORS.items()
    }
    score_columns = [*SIGNAL_FLOORS, "unmeasurable"]
    scores_df = (
        with_group_aggregates(bars_df, ["product", "trade_date"], *product_day_aggs)
        .withColumn(
            "level",
            F.when(F.abs(residual_level) < F.abs(level), residual_level).otherwise(
                level
            ),
        )
        .withColumns(
            {name: F.abs(F.col(name) - symbol_median(name)) for name in SIGNAL_FLOORS}
        )
        .withColumns(
            {name: null_to_zero(F.col(name) / scale) for name, scale in scales.items()}
        )
        .withColumn(
            "unmeasurable",
            F.when(F.col("unmeasurable"), UNMEASURABLE_SCORE).otherwise(0.0),
        )
        .select(
            *BAR_KEY,
            "close_price",
            F.sqrt(sum(F.col(name) ** 2 for name in score_columns)).alias("score"),
            first_matching_label(
                {
                    name: F.col(name) == F.greatest(*score_columns)
                    for name in score_columns
                }
            ).alias("main_signal"),
        )
    )
    return with_global_row_number(materialize(scores_df), [F.desc("score"), *BAR_KEY])
