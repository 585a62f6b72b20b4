"""Weekday calendar operations on time series. There is no holiday calendar, so holidays count as weekdays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import is_weekday, from_weekday_index, to_weekday_index
from barforge.functions.numbers import is_positive
from barforge.functions.rows import null_to_zero
from barforge.operators.scopes import inside, month_pieces
from barforge.operators.series import date_ordered_window, is_last, lag_by_date, so_far
from barforge.schemas import BAR_KEY


def explode_last_weekdays(df: DataFrame, end_date: Column, count: int) -> DataFrame:
    """Explode each row into the last ``count`` weekdays up to ``end_date``, as ``trade_date`` and 1-based ``day_no``."""
    if count < 1:
        raise ValueError(f"At least one weekday is needed, not {count}.")
    return df.withColumn(
        "day_no", F.explode(F.sequence(F.lit(1), F.lit(count)))
    ).withColumn(
        "trade_date",
        from_weekday_index(to_weekday_index(end_date) - count + F.col("day_no")),
    )


def find_weekday_gaps(bars: DataFrame) -> DataFrame:
    """Return one date window per range of consecutive missing weekdays in each series, with its ``missing_days``."""
    trade_date = F.col("trade_date")
    is_endpoint = lag_by_date(trade_date).isNull() | is_last()
    first_index = F.col("first")
    last_index = F.col("last")
    return (
        # Weekend bars must not split a gap, so keep them only when they start or end a series.
        bars.select(
            *BAR_KEY, (is_weekday(trade_date) | is_endpoint).alias("bounds_gap")
        )
        .filter("bounds_gap")
        .withColumns(
            {
                "first": to_weekday_index(lag_by_date(trade_date)) + 1,
                "last": to_weekday_index(F.date_sub(trade_date, 1)),
            }
        )
        .filter(first_index <= last_index)
        .select(
            "symbol",
            from_weekday_index(first_index).alias("start_date"),
            from_weekday_index(last_index).alias("end_date"),
            (last_index - first_index + 1).alias("missing_days"),
        )
    )


def plan_backfills(published: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the weekday gaps in ``published``, with ``days_in_raw`` counting the days available in ``raw``."""
    gaps = find_weekday_gaps(published).withColumn("gap", F.col("start_date"))
    raw_day_counts = (
        inside(
            raw.select(*BAR_KEY).filter(is_weekday(F.col("trade_date"))),
            month_pieces(gaps),
        )
        .groupBy("symbol", "gap")
        .agg(F.count("*").alias("days_in_raw"))
    )
    return (
        gaps.join(raw_day_counts, ["symbol", "gap"], "left")
        .withColumn("days_in_raw", null_to_zero("days_in_raw"))
        .drop("gap")
    )


def forward_fill_weekdays(bars: DataFrame) -> DataFrame:
    """Forward-fill the last positive close and its date onto every weekday of each series.

    Each bar is exploded into the weekdays up to the next bar, which avoids a join to a calendar table.
    """
    trade_date = F.col("trade_date")
    close = F.col("close_price")
    quote = F.when(is_positive(close), F.struct(close, trade_date.alias("price_date")))
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(trade_date).over(date_ordered_window()), 1), trade_date
    )
    first_index = F.col("first")
    last_index = F.col("last")
    return (
        bars.select(
            "symbol",
            F.last(quote, ignorenulls=True).over(so_far()).alias("quote"),
            (to_weekday_index(F.date_sub(trade_date, 1)) + 1).alias("first"),
            to_weekday_index(fill_end_date).alias("last"),
        )
        .filter(first_index <= last_index)
        .withColumn("number", F.explode(F.sequence(first_index, last_index)))
        .select(
            "symbol", from_weekday_index(F.col("number")).alias("trade_date"), "quote.*"
        )
        .withColumn(
            "is_filled", F.coalesce(F.col("price_date") < trade_date, F.lit(False))
        )
    )
