"""Window specs for per-symbol time series, and the return calculations shared by many jobs.

All frames use the same partitioning and ordering, so any number of them needs only one shuffle and sort. They
are row-based rather than date-based, and assume one row per symbol and date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barforge.functions.numbers import clip, is_positive

RETURN_LIMIT = 0.2


def series_window(extra_keys: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by symbol and any ``extra_keys``."""
    return Window.partitionBy("symbol", *extra_keys)


def date_ordered_window(extra_keys: Sequence[str] = ()) -> WindowSpec:
    return series_window(extra_keys).orderBy("trade_date")


def trailing(num_rows: int, extra_keys: Sequence[str] = ()) -> WindowSpec:
    """Return a rolling window of ``num_rows`` rows ending at the current row."""
    return date_ordered_window(extra_keys).rowsBetween(1 - num_rows, 0)


def preceding_rows_window(num_rows: int | None = None) -> WindowSpec:
    """Return a window over the ``num_rows`` rows before the current row, or all preceding rows by default."""
    return date_ordered_window().rowsBetween(
        -num_rows if num_rows else Window.unboundedPreceding, -1
    )


def so_far() -> WindowSpec:
    """Return a cumulative window from the start of the series through the current row."""
    return date_ordered_window().rowsBetween(Window.unboundedPreceding, 0)


def position(extra_keys: Sequence[str] = ()) -> Column:
    """Return the 1-based row number within the series."""
    return F.row_number().over(date_ordered_window(extra_keys))


def is_last() -> Column:
    return F.lead("trade_date").over(date_ordered_window()).isNull()


def lag_by_date(column: Column | str) -> Column:
    return F.lag(column).over(date_ordered_window())


def get_latest_rows(bars: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` rows of each series. Each task drops older rows before the shuffle."""
    recency_rank = F.row_number().over(series_window().orderBy(F.desc("trade_date")))
    return (
        bars.withColumn("age", recency_rank)
        .filter(F.col("age") <= num_rows)
        .drop("age")
    )


def assign_streak_ids(bars: DataFrame, value_column: str) -> DataFrame:
    """Add ``stretch``, a streak id shared by a symbol's consecutive rows with the same value in ``value_column``."""
    return bars.withColumn(
        "stretch", ~F.col(value_column).eqNullSafe(lag_by_date(value_column))
    ).withColumn("stretch", F.count_if("stretch").over(so_far()))


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a finite, positive close."""
    return bars.filter(is_positive(F.col("close_price")))


def compute_close_ratio() -> Column:
    """Return the ratio of a priced bar's close to the previous close."""
    return F.col("close_price") / lag_by_date("close_price")


def compute_simple_returns(bars: DataFrame) -> DataFrame:
    """Compute close-to-close returns of the priced bars as ``day_return``, dated at the later bar."""
    return _compute_returns(bars, compute_close_ratio() - 1)


def compute_clipped_log_returns(
    bars: DataFrame, limit: float = RETURN_LIMIT
) -> DataFrame:
    """Compute log returns as ``day_return``, clipped so that a single bad price cannot dominate a model fit."""
    return _compute_returns(bars, clip(F.log(compute_close_ratio()), limit))


def _compute_returns(bars: DataFrame, return_expr: Column) -> DataFrame:
    returns = filter_priced_bars(bars).select(
        "symbol", "trade_date", return_expr.alias("day_return")
    )
    return returns.filter(F.col("day_return").isNotNull())


def collect_series(df: DataFrame, value_column: str) -> DataFrame:
    """Collect each symbol's rows into parallel arrays in date order: ``days`` since the epoch and ``values``."""
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), value_column))
    )
    return (
        df.groupBy("symbol")
        .agg(points.alias("points"))
        .select(
            "symbol",
            F.col("points.day").alias("days"),
            F.col("points")[value_column].alias("values"),
        )
    )


def has_enough_returns(min_returns: int) -> Column:
    """Check that a collected series has at least ``min_returns`` returns and that not all of them are zero."""
    return (F.size("values") >= min_returns) & F.exists(
        "values", lambda value: value != 0
    )
