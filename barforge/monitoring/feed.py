"""Volume, timeliness and data quality metrics for the vendor feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import utc_date, utc_hour, week_start
from barforge.functions.numbers import finite_or_null
from barforge.functions.rows import null_to_zero
from barforge.operators.normalize import clean_deliveries, keyed_deliveries
from barforge.schemas import BAR_KEY, MIN_CLOSE

LATE_THRESHOLD_DAYS = 3
# 2 ** 14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
DEFECT_COLUMNS = ("null_symbols", "null_closes", "low_closes", "negative_volumes")


def compute_delivery_lateness(vendor_bars: DataFrame) -> DataFrame:
    """Compute age statistics for delivered bars and the number of first-seen bars per UTC fetch date.

    Ages are whole days, so exact percentiles are computed from a histogram without sorting each day's deliveries.
    """
    deliveries = keyed_deliveries(vendor_bars).withColumn(
        "fetch_date", utc_date(F.col("fetched_at"))
    )
    new_bar_counts = (
        deliveries.groupBy(*BAR_KEY)
        .agg(F.min("fetch_date").alias("fetch_date"))
        .groupBy("fetch_date")
        .agg(F.count("*").alias("new_bars"))
    )
    age = F.col("age")
    date_window = Window.partitionBy("fetch_date")

    def percentile(pct: int) -> Column:
        return F.min(F.when(F.col("rank") * 100 >= F.col("total") * pct, age))

    return (
        deliveries.select(
            "delivery_id",
            "fetch_date",
            F.datediff("fetch_date", "trade_date").alias("age"),
        )
        .distinct()
        .groupBy("fetch_date", "age")
        .count()
        .withColumns(
            {
                "rank": F.sum("count").over(date_window.orderBy("age")),
                "total": F.sum("count").over(date_window),
            }
        )
        .groupBy("fetch_date")
        .agg(
            F.sum("count").alias("deliveries"),
            null_to_zero(
                F.sum(F.when(age > LATE_THRESHOLD_DAYS, F.col("count")))
            ).alias("late_deliveries"),
            percentile(50).alias("median_age"),
            percentile(95).alias("p95_age"),
            F.max(age).alias("max_age"),
        )
        .join(new_bar_counts, "fetch_date", "left")
        .withColumn("new_bars", null_to_zero("new_bars"))
        .select(
            "fetch_date",
            "deliveries",
            "late_deliveries",
            "new_bars",
            "median_age",
            "p95_age",
            "max_age",
        )
    )


def estimate_distinct_bars(vendor_bars: DataFrame) -> DataFrame:
    """Estimate distinct bar and symbol counts per UTC week, plus the cumulative distinct bar count.

    Only HyperLogLog sketches are shuffled, and the running total merges one sketch per week.
    """
    weekly_sketches = (
        keyed_deliveries(vendor_bars)
        .groupBy(week_start(utc_date(F.col("fetched_at"))).alias("week_start"))
        .agg(
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), HLL_LG_CONFIG_K).alias("bars"),
            F.hll_sketch_agg(F.xxhash64("symbol"), HLL_LG_CONFIG_K).alias("symbols"),
        )
    )
    return weekly_sketches.select(
        "week_start",
        F.hll_sketch_estimate("bars").alias("week_bars"),
        F.hll_sketch_estimate(
            F.hll_union_agg("bars").over(Window.orderBy("week_start"))
        ).alias("total_bars"),
        F.hll_sketch_estimate("symbols").alias("week_symbols"),
    )


def get_top_symbols(vendor_bars: DataFrame, limit: int = 20) -> DataFrame:
    """Return the symbols with the most rows in the feed, along with the total row count for all non-null symbols.

    Counts are exact: with map-side aggregation, they are cheaper to shuffle than one sketch per task.
    """
    bars_with_symbol = vendor_bars.filter(F.col("symbol").isNotNull())
    return (
        bars_with_symbol.groupBy("symbol")
        .agg(F.count("*").alias("estimated_rows"))
        .orderBy(F.desc("estimated_rows"), "symbol")
        .limit(limit)
        .withColumn("total_rows", bars_with_symbol.agg(F.count("*")).scalar())
    )


def flag_delivery_defects(vendor_bars: DataFrame) -> DataFrame:
    """Return deduplicated deliveries with an ``undated`` flag and a flag for each of ``DEFECT_COLUMNS``."""
    has_negative_volume = (finite_or_null(F.col("volume")) <= -1).alias(
        "negative_volumes"
    )
    return (
        clean_deliveries(vendor_bars, has_negative_volume)
        .select(
            "delivery_id",
            "fetched_at",
            F.col("trade_date").isNull().alias("undated"),
            F.col("symbol").isNull().alias("null_symbols"),
            F.col("close_price").isNull().alias("null_closes"),
            (F.col("close_price") < MIN_CLOSE).alias("low_closes"),
            "negative_volumes",
        )
        .distinct()
    )


def hourly_quality(defects: DataFrame) -> DataFrame:
    """Count flagged deliveries per UTC hour. ``passed`` is true when all ``DEFECT_COLUMNS`` counts are zero."""
    flag_counts = [
        F.count_if(flag).alias(flag) for flag in ("undated", *DEFECT_COLUMNS)
    ]
    return (
        defects.groupBy(utc_hour(F.col("fetched_at")).alias("window_start"))
        .agg(F.count("*").alias("deliveries"), *flag_counts)
        .withColumn("passed", F.greatest(*DEFECT_COLUMNS) == 0)
    )
