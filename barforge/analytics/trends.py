"""Trend signals: moving-average crossovers and exponentially smoothed indicators."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.indicators import TOLERANCE
from barforge.functions.rows import first_matching_label
from barforge.models.layers import rolling_mean
from barforge.operators.matrices import points
from barforge.operators.series import (
    collect_series,
    position,
    lag_by_date,
    filter_priced_bars,
)
from barforge.schemas import BAR_KEY

RSI_LENGTH = 14

_SMOOTHED_SCHEMA = """
    symbol string, trade_date date, ema_12 double, ema_26 double, macd double, macd_signal double,
    rsi_14 double"""


def find_crossovers(
    bars: DataFrame, fast_length: int = 20, slow_length: int = 50
) -> DataFrame:
    """Return the bars on which the fast SMA crosses the slow SMA; ``trend`` is the direction of the crossover."""
    fast_col = f"sma_{fast_length}"
    slow_col = f"sma_{slow_length}"
    sma_diff = F.col(fast_col) - F.col(slow_col)
    margin = TOLERANCE * F.col(slow_col)
    return (
        filter_priced_bars(bars)
        .withColumns(
            {
                fast_col: rolling_mean(fast_length),
                slow_col: rolling_mean(slow_length),
                "position": position(),
            }
        )
        .withColumn(
            "trend",
            first_matching_label({"up": sma_diff > margin, "down": -sma_diff > margin}),
        )
        .where((F.col("position") >= slow_length) & F.col("trend").isNotNull())
        .withColumn("trend_before", lag_by_date("trend"))
        .where(F.col("trend") != F.col("trend_before"))
        .select(*BAR_KEY, "trend", "close_price", fast_col, slow_col)
    )


def compute_smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages, MACD and Wilder's RSI over each symbol's full history.

    Window functions cannot express these recursive indicators, so they run in pandas on batches of series.
    """
    return collect_series(filter_priced_bars(bars), "close_price").mapInArrow(
        _smooth_batches, _SMOOTHED_SCHEMA
    )


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        series_ids, days, closes = points(batch)
        close = pd.Series(closes)
        series_ids = pd.Series(series_ids)
        fast_ema = _ema_by_series(close, series_ids, span=12)
        slow_ema = _ema_by_series(close, series_ids, span=26)
        price_change = close.groupby(series_ids).diff()
        avg_gain = _wilder_average(price_change.clip(lower=0), series_ids)
        avg_loss = _wilder_average((-price_change).clip(lower=0), series_ids)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(pa.array(series_ids)),
                "trade_date": pa.array(days).cast(pa.date32()),
                "ema_12": fast_ema,
                "ema_26": slow_ema,
                "macd": fast_ema - slow_ema,
                "macd_signal": _ema_by_series(fast_ema - slow_ema, series_ids, span=9),
                "rsi_14": pa.array(
                    100 * avg_gain / (avg_gain + avg_loss), from_pandas=True
                ),
            }
        )


def _ema_by_series(
    values: pd.Series, series_ids: pd.Series, **ewm_kwargs: float
) -> pd.Series:
    """Compute an exponential moving average per series, seeded with its first value."""
    return (
        values.groupby(series_ids).ewm(adjust=False, **ewm_kwargs).mean().droplevel(0)
    )


def _wilder_average(changes: pd.Series, series_ids: pd.Series) -> pd.Series:
    """Compute Wilder's average: an EMA with ``alpha = 1 / RSI_LENGTH``, seeded with the mean of the first changes."""
    row_index = changes.groupby(series_ids).cumcount()
    seed = changes.where(row_index <= RSI_LENGTH).groupby(series_ids).transform("mean")
    return _ema_by_series(
        changes.where(row_index > RSI_LENGTH, seed.where(row_index == RSI_LENGTH)),
        series_ids,
        alpha=1 / RSI_LENGTH,
    )
