"""Futures curve analytics per product: front-month series and calendar spreads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.rows import first_matching_label
from barforge.operators.instruments import listed
from barforge.operators.series import lag_by_date, filter_priced_bars
from barforge.schemas import BAR_KEY

DAYS_PER_YEAR = 365


def get_unexpired_quotes(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the positive closes of dated contracts on or before their expiry date."""
    quotes = listed(
        filter_priced_bars(bars).select(*BAR_KEY, "close_price"),
        instruments,
        "product",
        "expiry_date",
    )
    return quotes.filter(F.col("expiry_date") >= F.col("trade_date"))


def build_front_month_series(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each product's front-month contract per day, with closes back-adjusted by ratio for later rolls."""
    lag_columns = {
        "date_before": lag_by_date("trade_date"),
        "close_before": lag_by_date("close_price"),
    }
    product_window = Window.partitionBy("product").orderBy("trade_date")
    later_dates_window = (
        Window.partitionBy("product")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_roll = F.coalesce(
        F.col("symbol") != F.lag("symbol").over(product_window), F.lit(False)
    )
    both_quoted = F.col("date_before") == F.lag("trade_date").over(product_window)
    roll_factor = F.when(
        is_roll & both_quoted,
        F.col("close_before") / F.lag("close_price").over(product_window),
    )
    cumulative_factor = F.coalesce(
        F.product("factor").over(later_dates_window), F.lit(1.0)
    )
    return (
        get_unexpired_quotes(bars, instruments)
        .withColumns(lag_columns)
        .groupBy("product", "trade_date")
        .agg(
            F.min(F.struct("expiry_date", "symbol", "close_price", *lag_columns)).alias(
                "front"
            )
        )
        .select("product", "trade_date", "front.*")
        .withColumns({"rolled": is_roll, "factor": roll_factor})
        .withColumn("adjusted_close", F.col("close_price") * cumulative_factor)
        .select(
            "product", "trade_date", "symbol", "close_price", "rolled", "adjusted_close"
        )
    )


def compute_front_spreads(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute the daily spread and implied annualized carry between each product's two nearest expiries."""
    near = F.col("near")
    far = F.col("far")
    spread = F.col("spread")
    expiry_window = Window.partitionBy("product", "trade_date").orderBy("expiry_date")
    carry = (
        spread
        / near.close_price
        * 100
        * DAYS_PER_YEAR
        / F.datediff(far.expiry_date, near.expiry_date)
    )
    return (
        get_unexpired_quotes(bars, instruments)
        .groupBy("product", "trade_date", "expiry_date")
        .agg(F.min(F.struct("symbol", "close_price", "expiry_date")).alias("near"))
        .withColumns(
            {
                "far": F.lead(near).over(expiry_window),
                "place": F.row_number().over(expiry_window),
            }
        )
        .filter((F.col("place") == 1) & far.isNotNull())
        .withColumn("spread", far.close_price - near.close_price)
        .select(
            "product",
            "trade_date",
            near.symbol.alias("near_symbol"),
            far.symbol.alias("far_symbol"),
            spread,
            carry.alias("annual_carry_pct"),
            first_matching_label(
                {"contango": spread > 0, "backwardation": spread < 0}, otherwise="flat"
            ).alias("curve"),
        )
    )
