"""Completeness checks: symbol coverage, row count reconciliation and control totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import month_start
from barforge.functions.numbers import finite_or_null
from barforge.functions.rows import first_matching_label, null_to_zero
from barforge.operators.scopes import get_day_bit


def compute_symbol_extents(raw_df: DataFrame) -> DataFrame:
    """Return the row count (``raw_rows``) and the first and last trade date of each symbol."""
    return raw_df.groupBy("symbol").agg(
        F.count("*").alias("raw_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def compute_coverage(raw_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Return each listed or stored symbol's date range and its lag behind the table's last date, or its expiry if earlier."""
    expected_last_date = F.least(
        raw_df.agg(F.max("trade_date")).scalar(), F.col("expiry_date")
    )
    last_date = F.col("last_date")
    status_conditions = {
        "missing": last_date.isNull(),
        "unlisted": F.col("is_listed").isNull(),
    }
    return (
        instruments_df.select("symbol", "expiry_date", F.lit(True).alias("is_listed"))
        .join(compute_symbol_extents(raw_df), "symbol", "full")
        .select(
            "symbol",
            first_matching_label(status_conditions, otherwise="covered").alias(
                "status"
            ),
            null_to_zero("raw_rows").alias("raw_rows"),
            "first_date",
            "last_date",
            F.datediff(F.greatest(expected_last_date, last_date), last_date).alias(
                "days_behind"
            ),
        )
    )


def reconcile(raw_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Compare raw and published row counts per symbol and month, and count the dates found in only one table.

    Each table's dates are aggregated into one bitmask per month before the shuffle, which avoids joining the bars.
    """
    trade_date = F.col("trade_date")
    day_bit_dfs = [
        bars_df.select(
            "symbol",
            month_start(trade_date).alias("month_start"),
            get_day_bit(F.dayofmonth(trade_date)).alias(layer),
        )
        for layer, bars_df in (("raw", raw_df), ("published", published_df))
    ]
    raw_mask = null_to_zero(F.bit_or("raw"))
    published_mask = null_to_zero(F.bit_or("published"))
    mismatch_mask = raw_mask.bitwiseXOR(published_mask)
    return (
        DataFrame.unionByName(*day_bit_dfs, allowMissingColumns=True)
        .groupBy("symbol", "month_start")
        .agg(
            F.count("raw").alias("raw_rows"),
            F.count("published").alias("published_rows"),
            F.bit_count(mismatch_mask.bitwiseAND(raw_mask))
            .cast("bigint")
            .alias("raw_only"),
            F.bit_count(mismatch_mask.bitwiseAND(published_mask))
            .cast("bigint")
            .alias("published_only"),
        )
        .withColumn("counts_match", F.col("raw_rows") == F.col("published_rows"))
    )


def compute_control_totals(published_df: DataFrame) -> DataFrame:
    """Compute per-symbol control totals for comparing two versions of the published table."""
    return published_df.groupBy("symbol").agg(
        F.count("*").alias("published_rows"),
        F.max("trade_date").alias("last_trade_date"),
        F.max("published_at").alias("last_published_at"),
        null_to_zero(F.sum(finite_or_null(F.col("close_price")))).alias("close_sum"),
    )
