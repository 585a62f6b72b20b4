"""Find and recompute the rows of a rolling-window model that are affected by changed bars.

Window frames are row-based, so no fixed number of days guarantees enough context. Bar counts per symbol
and month identify the months that contain the neighbouring rows without scanning the bars themselves.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import month_start
from barforge.functions.indicators import BAND_LENGTH
from barforge.functions.rows import null_to_zero
from barforge.operators.series import so_far
from barforge.schemas import BAR_KEY

LOOKBACK_ROWS = BAND_LENGTH - 1
MONTHLY_COUNTS_SCHEMA = "symbol string, trade_date date, bars bigint"


def count_monthly_bars(bars: DataFrame) -> DataFrame:
    """Count bars per symbol and month, with the first day of the month as ``trade_date``."""
    return bars.groupBy(
        "symbol", month_start(F.col("trade_date")).alias("trade_date")
    ).agg(F.count("*").alias("bars"))


def spans(bars: DataFrame) -> DataFrame:
    """Return a window table with one row per symbol, spanning its first to last date in ``bars``."""
    return bars.groupBy("symbol").agg(
        F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date")
    )


def find_affected_months(
    monthly_counts: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Return the ``symbol`` and month (as ``trade_date``) of each changed key and the 19 bars on either side."""
    month = F.col("trade_date")
    bar_count = null_to_zero("bars")

    def count_bars_since_change(order: Column) -> Column:
        cumulative_window = (
            Window.partitionBy("symbol")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_total = F.sum(bar_count).over(cumulative_window)
        return (
            running_total
            - bar_count
            - F.max(F.when(F.col("is_changed"), running_total)).over(cumulative_window)
        )

    changed_months = changed_keys.select(
        "symbol",
        month_start(month).alias("trade_date"),
        F.lit(True).alias("is_changed"),
    )
    return (
        monthly_counts.join(changed_keys, "symbol", "left_semi")
        .join(changed_months.distinct(), list(BAR_KEY), "full")
        .withColumn(
            "distance",
            F.least(
                count_bars_since_change(month.asc()),
                count_bars_since_change(month.desc()),
            ),
        )
        .filter(F.col("distance") < LOOKBACK_ROWS)
        .select(*BAR_KEY)
    )


def recompute_affected_rows(
    model: Callable[[DataFrame], DataFrame],
    bars: DataFrame,
    months: DataFrame,
    changed_keys: DataFrame,
) -> DataFrame:
    """Run ``model`` on the bars in ``months`` and return the rows for each changed key and the 19 rows after it.

    ``changed_keys`` must be distinct.
    """
    context_bars = (
        bars.withColumn("month", month_start(F.col("trade_date")))
        .join(
            months.withColumnRenamed("trade_date", "month"),
            ["symbol", "month"],
            "left_semi",
        )
        .drop("month")
    )
    model_rows = model(context_bars)
    # Use a full outer join: a deleted bar has no model row, but still marks the start of a change.
    return (
        model_rows.withColumn("is_row", F.lit(True))
        .join(
            changed_keys.select(*BAR_KEY, F.lit(True).alias("is_changed")),
            list(BAR_KEY),
            "full",
        )
        .withColumn("row_no", F.count("is_row").over(so_far()))
        .withColumn(
            "last_change",
            F.max(F.when(F.col("is_changed"), F.col("row_no"))).over(so_far()),
        )
        .filter(
            F.col("is_row") & (F.col("row_no") - F.col("last_change") <= LOOKBACK_ROWS)
        )
        .select(*model_rows.columns)
    )
