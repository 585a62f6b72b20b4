"""Bollinger Band screens, signals and backtests."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.indicators import (
    BAND_LENGTH,
    BAND_WIDTH,
    TOLERANCE,
    band_side,
    bollinger_bands,
)
from barforge.functions.numbers import finite_or_null, is_positive, percent_change
from barforge.functions.rows import first_matching_label, explode_records
from barforge.models.layers import has_full_frame, metrics, snapshot, with_indicators
from barforge.operators.distributions import describe
from barforge.operators.instruments import join_instrument_columns, listed
from barforge.operators.moments import get_moments_column, with_rolling_moments
from barforge.operators.revisions import get_closes_as_of
from barforge.operators.series import (
    date_ordered_window,
    is_last,
    get_latest_rows,
    assign_streak_ids,
    position,
    preceding_rows_window,
    lag_by_date,
)
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY

# Maps lookback length (rows) to band width (standard deviations).
BAND_SETTINGS = {10: 1.5, 20: 2.0, 50: 2.5, 200: 2.0}
SQUEEZE_TOLERANCE_FACTOR = 0.999999


def build_band_screen(published_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its band zone and age in days."""
    latest_bars = (
        snapshot(get_latest_rows(published_bars, BAND_LENGTH))
        .withColumn("is_last", is_last())
        .filter("is_last")
    )
    band_zone = F.coalesce(
        band_side(),
        first_matching_label({"none": F.col("percent_b").isNull()}, otherwise="inside"),
    )
    return join_instrument_columns(latest_bars, instruments, "commodity").select(
        "symbol",
        "commodity",
        "trade_date",
        "close_price",
        "daily_return_pct",
        "sma_20",
        "percent_b",
        band_zone.alias("band_zone"),
        F.datediff(
            published_bars.agg(F.max("trade_date")).scalar(), "trade_date"
        ).alias("days_old"),
    )


def compute_bands_by_length(
    bars: DataFrame, settings: Mapping[int, float] = BAND_SETTINGS
) -> DataFrame:
    """Compute bands for several lookbacks in one sort, returning a row per bar and setting with a full window."""
    bars_with_moments = with_rolling_moments(
        bars.withColumn("position", position()),
        finite_or_null(F.col("close_price")),
        settings,
    )

    def build_band_record(length: int, width: float) -> dict[str, object]:
        mean = get_moments_column(length).mean
        stddev = F.sqrt(get_moments_column(length).variance)
        return {
            "window_size": length,
            "sma": mean,
            "volatility": stddev,
            **bollinger_bands(mean, stddev, width),
        }

    return (
        bars_with_moments.select(
            *BAR_KEY,
            "position",
            explode_records(
                build_band_record(*setting) for setting in settings.items()
            ),
        )
        .filter(F.col("position") >= F.col("window_size"))
        .drop("position")
    )


def find_band_excursions(bars: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive closes outside the same band."""
    labeled_bars = metrics(bars).withColumns(
        {"side": band_side(), "is_last": is_last()}
    )
    extreme_percent_b = F.when(F.col("side") == "above", F.max("percent_b")).otherwise(
        F.min("percent_b")
    )
    return (
        assign_streak_ids(labeled_bars, "side")
        .filter(F.col("side").isNotNull())
        .groupBy("symbol", "stretch", "side")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("bars"),
            extreme_percent_b.alias("extreme_percent_b"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .select(
            "symbol",
            "first_date",
            "last_date",
            "side",
            "bars",
            "extreme_percent_b",
            "ongoing",
        )
    )


def find_band_squeezes(bars: DataFrame, lookback: int = 120) -> DataFrame:
    """Return bars whose bandwidth, normalized by the SMA, is below its minimum over the prior ``lookback`` bars."""
    return (
        metrics(bars)
        .filter(F.col("sma_20") > 0)
        .select(
            *BAR_KEY,
            (2 * BAND_WIDTH * F.col("volatility") / F.col("sma_20")).alias("bandwidth"),
        )
        .withColumns(
            {
                "prior_min": F.min("bandwidth").over(preceding_rows_window(lookback)),
                "position": position(),
            }
        )
        .filter(
            (F.col("position") > lookback)
            & (F.col("bandwidth") < SQUEEZE_TOLERANCE_FACTOR * F.col("prior_min"))
        )
        .drop("position")
    )


def compute_post_breakout_returns(
    bars: DataFrame, instruments: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns from the first close of each excursion by commodity, side and horizon."""
    close = F.col("close_price")
    forward_close = F.col("later_close")
    lead_columns = {
        f"close_{horizon}": F.lead(close, horizon).over(date_ordered_window())
        for horizon in horizons
    }
    horizon_records = (
        {"horizon": horizon, "later_close": F.col(name)}
        for horizon, name in zip(horizons, lead_columns)
    )
    breakouts = (
        metrics(bars)
        .withColumn("side", band_side())
        .withColumns({**lead_columns, "side_before": lag_by_date("side")})
        .filter(
            F.col("side").isNotNull() & ~F.col("side").eqNullSafe(F.col("side_before"))
        )
        .select("symbol", "side", close, explode_records(horizon_records))
        .filter(is_positive(close) & is_positive(forward_close))
    )
    group_cols = ["commodity", "side", "horizon"]
    forward_returns = listed(breakouts, instruments, "commodity").select(
        *group_cols,
        percent_change(close, forward_close).alias("value"),
        (forward_close > close).cast("double").alias("rose"),
    )
    return describe(
        materialize(forward_returns), group_cols, F.avg("rose").alias("share_up")
    ).select(
        *group_cols,
        F.col("row_count").alias("breakouts"),
        F.col("mean_value").alias("mean_return_pct"),
        F.col("median_value").alias("median_return_pct"),
        "share_up",
    )


def backtest_mean_reversion(bars: DataFrame) -> DataFrame:
    """Return the trades from buying below the lower band and selling above the moving average.

    A signal triggers a trade only if it differs from the previous one, which avoids tracking position state per row.
    """
    close = F.col("close_price")
    percent_b = F.col("percent_b")
    signal = F.col("signal")
    return (
        metrics(bars)
        .withColumn(
            "signal",
            first_matching_label(
                {"buy": percent_b < -TOLERANCE, "sell": percent_b > 0.5 + TOLERANCE}
            ),
        )
        .filter(signal.isNotNull() & (close > 0))
        .withColumn(
            "acts", signal != F.lag(signal, 1, "sell").over(date_ordered_window())
        )
        .filter("acts")
        .select(
            "symbol",
            signal,
            F.col("trade_date").alias("entry_date"),
            close.alias("entry_price"),
            F.lead("trade_date").over(date_ordered_window()).alias("exit_date"),
            F.lead(close).over(date_ordered_window()).alias("exit_price"),
        )
        .filter(signal == "buy")
        .withColumn(
            "return_pct", percent_change(F.col("entry_price"), F.col("exit_price"))
        )
        .drop("signal")
    )


def compute_point_in_time_metrics(
    published_bars: DataFrame, vendor_bars: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute the indicators as of each cutoff, excluding later bars and corrections."""
    return (
        with_indicators(
            get_closes_as_of(published_bars, vendor_bars, cutoffs), per=["as_of"]
        )
        .filter(has_full_frame())
        .select("as_of", *BAR_KEY, "close_price", "sma_20", "volatility", "percent_b")
    )


def get_effective_bands(published_bars: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return the latest bands published before each symbol's ``trade_date``, unless stale or of zero width."""
    trade_date = F.col("trade_date")
    valid_days = F.least(
        F.datediff(F.lead(trade_date).over(date_ordered_window()), trade_date),
        F.lit(max_age_days),
    )
    return (
        metrics(published_bars)
        .withColumn("valid_days", valid_days)
        .filter(F.col("volatility") > 0)
        .withColumn("age", F.explode(F.sequence(F.lit(1), "valid_days")))
        .withColumns(
            {"trade_date": F.date_add(trade_date, "age"), "band_date": trade_date}
        )
        .select(*BAR_KEY, "band_date", "upper_band", "lower_band")
    )


def find_band_breaches(deliveries: DataFrame, effective_bands: DataFrame) -> DataFrame:
    """Return the distinct deliveries whose close is outside that day's bands from ``get_effective_bands``."""
    close = F.col("close_price")
    breach_conditions = {
        "above": close - F.col("upper_band") > TOLERANCE * close,
        "below": F.col("lower_band") - close > TOLERANCE * close,
    }
    return (
        deliveries.join(effective_bands, list(BAR_KEY))
        .select(
            "delivery_id",
            *BAR_KEY,
            close,
            first_matching_label(breach_conditions).alias("side"),
            "band_date",
            "upper_band",
            "lower_band",
        )
        .filter(F.col("side").isNotNull())
        .distinct()
    )
