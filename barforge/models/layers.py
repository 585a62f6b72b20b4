"""Model layers defined as DataFrame transformations of the published table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.indicators import (
    BAND_LENGTH,
    bollinger_bands,
    daily_range,
    daily_return_pct,
    series_key,
)
from barforge.functions.numbers import finite_or_null
from barforge.operators.series import position, trailing
from barforge.schemas import (
    INDICATOR_COLUMNS,
    BAR_KEY,
    MEASURE_COLUMNS,
    SNAPSHOT_SCHEMA,
)

METRIC_COLUMNS = (
    *BAR_KEY,
    "close_price",
    "sma_20",
    "volatility",
    "window_size",
    "upper_band",
    "lower_band",
    "percent_b",
)


def staging(published: DataFrame) -> DataFrame:
    """Select published bars with their analytics column names, without cleaning or filtering."""
    return published.select(
        *BAR_KEY,
        *MEASURE_COLUMNS,
        F.col("source").alias("data_source"),
        "published_at",
        series_key().alias("series_key")
    )


def rolling_mean(length: int = BAND_LENGTH, per: Sequence[str] = ()) -> Column:
    """Return the mean of the finite close prices in the trailing ``length`` rows."""
    return F.avg(finite_or_null(F.col("close_price"))).over(trailing(length, per))


def rolling_stddev(length: int = BAND_LENGTH, per: Sequence[str] = ()) -> Column:
    """Return the rolling population standard deviation of finite close prices (not returns), without annualizing."""
    return F.stddev_pop(finite_or_null(F.col("close_price"))).over(
        trailing(length, per)
    )


def rolling_row_count(length: int = BAND_LENGTH, per: Sequence[str] = ()) -> Column:
    """Return the number of rows in the trailing window, including rows with no close price."""
    return F.least(position(per), F.lit(length)).cast("bigint")


def with_indicators(bars: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``window_size`` and the five indicators to every bar, including bars with a partial window."""
    rolling_columns = {
        "sma_20": rolling_mean(per=per),
        "volatility": rolling_stddev(per=per),
        "window_size": rolling_row_count(per=per),
    }
    return bars.withColumns(rolling_columns).withColumns(
        bollinger_bands(F.col("sma_20"), F.col("volatility"))
    )


def has_full_frame() -> Column:
    return F.col("window_size") == BAND_LENGTH


def metrics(bars: DataFrame) -> DataFrame:
    """Compute the moving average, volatility, Bollinger Bands and %B for bars with a full lookback window."""
    return with_indicators(bars).filter(has_full_frame()).select(*METRIC_COLUMNS)


def snapshot(published: DataFrame) -> DataFrame:
    """Return every bar with its range, return and indicators. Indicators are null during a series' warm-up period.

    Equivalent to left-joining staging to metrics, but uses one scan, one shuffle and no join.
    """
    return (
        with_indicators(staging(published))
        .withColumns(
            {name: F.when(has_full_frame(), F.col(name)) for name in INDICATOR_COLUMNS}
        )
        .withColumns(
            {"daily_range": daily_range(), "daily_return_pct": daily_return_pct()}
        )
        .select(*SNAPSHOT_SCHEMA.names)
    )
