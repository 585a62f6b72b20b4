"""Per-symbol risk measures, computed only from bars with a finite, positive close."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.indicators import TOLERANCE
from barforge.functions.numbers import is_finite
from barforge.operators.series import (
    compute_close_ratio,
    position,
    preceding_rows_window,
    lag_by_date,
    filter_priced_bars,
    compute_simple_returns,
    so_far,
    trailing,
    series_window,
)
from barforge.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 252
VOLATILITY_WINDOW = 20
ATR_WINDOW = 14


def compute_volatility_and_atr(bars: DataFrame) -> DataFrame:
    """Compute log returns, annualized volatility, true range and average true range (ATR)."""
    high = F.col("high_price")
    low = F.col("low_price")
    prev_close = lag_by_date("close_price")
    true_range = F.when(
        is_finite(high) & is_finite(low) & prev_close.isNotNull(),
        F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)),
    )
    volatility = F.stddev_samp("log_return").over(
        trailing(VOLATILITY_WINDOW)
    ) * math.sqrt(TRADING_DAYS_PER_YEAR)
    atr = F.avg("true_range").over(trailing(ATR_WINDOW))
    return (
        filter_priced_bars(bars)
        .withColumns(
            {
                "log_return": F.log(compute_close_ratio()),
                "true_range": true_range,
                "position": position(),
            }
        )
        .select(
            *BAR_KEY,
            "log_return",
            F.when(F.col("position") > VOLATILITY_WINDOW, volatility).alias(
                "annual_volatility"
            ),
            "true_range",
            F.when(F.col("position") > ATR_WINDOW, atr).alias("atr_14"),
        )
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    close = F.col("close_price")
    trade_date = F.col("trade_date")
    running_max = F.col("high")
    worst_drawdown = F.col("worst")
    # Negate prices and drawdowns so that a single min() finds the extreme and breaks ties by earliest date.
    peak = F.min(F.struct((-close).alias("negated"), trade_date.alias("date"))).over(
        so_far()
    )
    drawdown = F.struct(
        (close / running_max - 1).alias("negated"),
        trade_date.alias("date"),
        running_max,
        F.col("peak.date").alias("peak_date"),
    )

    def min_date_if_drawdown(date_col: Column) -> Column:
        return F.min(F.when(worst_drawdown.negated < 0, date_col))

    return (
        filter_priced_bars(bars)
        .withColumn("peak", peak)
        .withColumn("high", -F.col("peak.negated"))
        .withColumn("worst", F.min(drawdown).over(series_window()))
        .groupBy("symbol")
        .agg(
            F.abs(F.min(worst_drawdown.negated)).alias("max_drawdown"),
            min_date_if_drawdown(worst_drawdown.peak_date).alias("peak_date"),
            min_date_if_drawdown(worst_drawdown.date).alias("trough_date"),
            min_date_if_drawdown(
                F.when(
                    (trade_date > worst_drawdown.date) & (close >= worst_drawdown.high),
                    trade_date,
                )
            ).alias("recovery_date"),
        )
    )


def compute_historical_var(
    bars: DataFrame, lookback: int = 100, tail_size: int = 5
) -> DataFrame:
    """Compute VaR and expected shortfall from the worst ``tail_size`` of the previous ``lookback`` returns."""
    tail_returns = F.col("worst")
    var_threshold = F.get(tail_returns, tail_size - 1)
    # Sum the excess losses over the threshold so that floating-point error cannot push the shortfall below VaR.
    mean_excess_loss = (
        F.aggregate(tail_returns, F.lit(0.0), lambda acc, x: acc + (var_threshold - x))
        / tail_size
    )
    return (
        compute_simple_returns(bars)
        .withColumns(
            {
                "worst": F.collect_list("day_return").over(
                    preceding_rows_window(lookback)
                ),
                "position": position(),
            }
        )
        .filter(F.col("position") > lookback)
        .withColumn("worst", F.slice(F.sort_array(tail_returns), 1, tail_size))
        .select(
            *BAR_KEY,
            "day_return",
            (-var_threshold).alias("value_at_risk"),
            (mean_excess_loss - var_threshold).alias("expected_shortfall"),
            (var_threshold - F.col("day_return") > TOLERANCE).alias("breach"),
        )
    )


def compute_quarterly_beta(
    bars: DataFrame, benchmark: str, min_pairs: int = 20
) -> DataFrame:
    """Compute each symbol's quarterly beta and correlation against the benchmark's returns."""
    symbol_return = F.col("day_return")
    market_return = F.col("market_return")
    # Safe to broadcast: a single symbol has at most one return per calendar day.
    benchmark_returns = compute_simple_returns(
        bars.filter(F.col("symbol") == benchmark)
    ).select("trade_date", symbol_return.alias("market_return"))
    covariance = F.covar_pop(symbol_return, market_return)
    market_has_variance = F.min(market_return) < F.max(market_return)
    symbol_has_variance = F.min(symbol_return) < F.max(symbol_return)
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(market_return) * F.var_pop(symbol_return))
    )
    return (
        compute_simple_returns(bars)
        .join(F.broadcast(benchmark_returns), "trade_date")
        .groupBy("symbol", F.trunc("trade_date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                market_has_variance, F.try_divide(covariance, F.var_pop(market_return))
            ).alias("beta"),
            F.when(market_has_variance & symbol_has_variance, correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("pairs") >= min_pairs)
    )
