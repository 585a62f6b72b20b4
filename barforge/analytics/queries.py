"""Named queries for traders and risk managers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barforge.analytics import bands, correlation, curves, risk, rollups, trends
from barforge.defaults import BENCHMARK, AS_OF_CUTOFFS
from barforge.models.layers import snapshot
from barforge.sources.inputs import read_input, read_inputs


def latest_band_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest bar and where it closed relative to its bands."""
    return bands.build_band_screen(*_read_market_inputs(spark, data_dir))


def multi_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands over 10, 20, 50 and 200 bars."""
    return bands.compute_bands_by_length(_published(spark, data_dir))


def band_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of closes outside the bands, with its length and most extreme %B."""
    return bands.find_band_excursions(_published(spark, data_dir))


def band_squeezes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol's bands are the narrowest in about six months."""
    return bands.find_band_squeezes(_published(spark, data_dir))


def breakout_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each commodity's forward returns 1, 5 and 20 bars after a band breakout."""
    return bands.compute_post_breakout_returns(*_read_market_inputs(spark, data_dir))


def band_reversion_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a mean-reversion strategy: buy below the lower band, sell above the moving average."""
    return bands.backtest_mean_reversion(_published(spark, data_dir))


def metrics_as_known_at(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = AS_OF_CUTOFFS
) -> DataFrame:
    """Compute point-in-time indicators for backtesting without look-ahead bias."""
    return bands.compute_point_in_time_metrics(
        *read_inputs(spark, data_dir, "published_bars", "vendor_bars"), cutoffs
    )


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the 20-bar SMA crosses the 50-bar SMA."""
    return trends.find_crossovers(_published(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI for each bar."""
    return trends.compute_smoothed_indicators(_published(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each trading day."""
    return rollups.find_top_movers(*_read_market_inputs(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return rollups.resample_bars(_published(spark, data_dir))


def commodity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot by month at the product, commodity and market levels."""
    published_bars, instruments = _read_market_inputs(spark, data_dir)
    return rollups.build_market_rollup(snapshot(published_bars), instruments)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of each commodity's daily returns."""
    return rollups.compute_return_quantiles(*_read_market_inputs(spark, data_dir))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns, annualized volatility and average true range."""
    return risk.compute_volatility_and_atr(_published(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return risk.compute_max_drawdowns(_published(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling historical 95% value at risk and expected shortfall, and flag VaR breaches."""
    return risk.compute_historical_var(_published(spark, data_dir))


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's quarterly beta against the benchmark contract."""
    return risk.compute_quarterly_beta(_published(spark, data_dir), benchmark)


def contract_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between each product's contracts to identify hedges and diverging series."""
    return correlation.compute_product_correlations(
        *_read_market_inputs(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated continuous series, which represent the same exposure."""
    return correlation.group_correlated_series(*_read_market_inputs(spark, data_dir))


def continuous_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's front-month series, back-adjusted for roll gaps."""
    return curves.build_front_month_series(*_read_market_inputs(spark, data_dir))


def calendar_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread and curve slope between each product's two nearest contracts."""
    return curves.compute_front_spreads(*_read_market_inputs(spark, data_dir))


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "published_bars")


def _read_market_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "published_bars", "instruments")
