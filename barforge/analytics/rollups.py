"""Aggregations across time periods and symbols."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import month_start
from barforge.functions.indicators import band_side, daily_return_pct
from barforge.functions.numbers import finite_or_null, is_finite
from barforge.functions.rows import first_matching_label, null_to_zero, explode_records
from barforge.operators.instruments import join_instrument_columns, listed
from barforge.schemas import BAR_KEY


def find_top_movers(
    bars: DataFrame, instruments: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each day's top gainers and losers. The rank limit is applied per partition before the shuffle."""
    daily_return = F.col("daily_return_pct")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    movers = (
        bars.select(*BAR_KEY, daily_return_pct().alias("daily_return_pct"))
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return join_instrument_columns(movers, instruments, "commodity").select(
        "trade_date", "side", "place", "symbol", "commodity", daily_return
    )


def resample_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to each of the ``periods``: 'week', 'month', 'quarter' or 'year'."""

    def date_if_finite(price_col: str) -> Column:
        return F.when(is_finite(F.col(price_col)), F.col("trade_date"))

    period_records = (
        {"period_kind": period, "period_start": F.trunc("trade_date", period)}
        for period in periods
    )
    return (
        bars.select("*", explode_records(period_records))
        .groupBy("symbol", "period_kind", "period_start")
        .agg(
            F.min_by("open_price", date_if_finite("open_price")).alias("open_price"),
            F.max(finite_or_null(F.col("high_price"))).alias("high_price"),
            F.min(finite_or_null(F.col("low_price"))).alias("low_price"),
            F.max_by("close_price", date_if_finite("close_price")).alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def build_market_rollup(snapshot: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate the snapshot by month at the product, commodity and market levels.

    Bars are pre-aggregated by symbol and month, so the grouping sets expand few rows and need no distinct count.
    """
    monthly_totals = snapshot.groupBy(
        "symbol", month_start(F.col("trade_date")).alias("month_start")
    ).agg(
        F.count("*").alias("bars"),
        F.sum("volume").alias("volume"),
        F.sum("daily_return_pct").alias("return_sum"),
        F.count("daily_return_pct").alias("returns"),
        F.count_if(band_side() == "above").alias("bars_above"),
        F.count_if(band_side() == "below").alias("bars_below"),
    )
    group_cols = ["month_start", "commodity", "product"]
    tier_conditions = {
        "market": F.col("commodity").isNull(),
        "commodity": F.col("product").isNull(),
    }
    aggregates = {
        "bars": F.sum("bars"),
        "symbols": F.count("*"),
        "total_volume": null_to_zero(F.sum("volume")),
        "mean_return_pct": F.try_divide(F.sum("return_sum"), F.sum("returns")),
        "bars_above": F.sum("bars_above"),
        "bars_below": F.sum("bars_below"),
    }
    return (
        join_instrument_columns(monthly_totals, instruments, "commodity", "product")
        .fillna("unlisted", subset=["commodity", "product"])
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(
            "month_start",
            first_matching_label(tier_conditions, otherwise="product").alias("tier"),
            "commodity",
            "product",
            *aggregates,
        )
        .fillna("*", subset=["commodity", "product"])
    )


def compute_return_quantiles(
    bars: DataFrame,
    instruments: DataFrame,
    percentiles: tuple[int, ...] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute percentiles of open-to-close returns per commodity, within a relative rank error of ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        listed(
            bars.select("symbol", daily_return_pct().alias("move")).dropna(),
            instruments,
            "commodity",
        )
        .groupBy("commodity")
        .agg(
            F.count("*").alias("bars"),
            F.percentile_approx("move", probabilities, accuracy).alias("return_pct"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("commodity", "bars", F.inline(F.arrays_zip("pct", "return_pct")))
        .select("commodity", "pct", "bars", "return_pct")
    )
