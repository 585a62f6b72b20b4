"""Row-level validation of the vendor's delivery log."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import first_matching_label
from barforge.operators.instruments import flag_listed_symbols_skewed
from barforge.operators.normalize import clean_deliveries, keyed_deliveries
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS, MIN_CLOSE

RESPONSE_KEY = ["run_id", *BAR_KEY]


def _get_run_responses(vendor_bars_df: DataFrame) -> DataFrame:
    return keyed_deliveries(vendor_bars_df).filter(F.col("run_id").isNotNull())


def _find_duplicate_response_keys(vendor_bars_df: DataFrame) -> DataFrame:
    return (
        _get_run_responses(vendor_bars_df)
        .groupBy(*RESPONSE_KEY)
        .agg((F.min("delivery_id") < F.max("delivery_id")).alias("is_repeated"))
        .filter("is_repeated")
    )


def validate_deliveries(
    vendor_bars_df: DataFrame, instruments_df: DataFrame
) -> DataFrame:
    """Deduplicate and clean deliveries. Invalid rows get a quarantine ``reason`` and keep their ``original`` record."""
    quarantine_conditions = {
        "no_date": F.col("trade_date").isNull(),
        "unknown_symbol": ~F.col("is_listed"),
        "null_close": F.col("close_price").isNull(),
        "low_close": F.col("close_price") < MIN_CLOSE,
        "negative_volume": F.col("volume") < 0,
        "duplicate_key": F.col("is_repeated"),
    }
    original_record = F.struct(*vendor_bars_df.columns).alias("original")
    return (
        clean_deliveries(
            flag_listed_symbols_skewed(vendor_bars_df, instruments_df).distinct(),
            original_record,
            F.col("is_listed"),
        )
        .join(
            materialize(_find_duplicate_response_keys(vendor_bars_df)),
            RESPONSE_KEY,
            "left",
        )
        .withColumn("reason", first_matching_label(quarantine_conditions))
        .withColumn("original", F.when(F.col("reason").isNotNull(), F.col("original")))
        .select(
            "delivery_id",
            *RESPONSE_KEY,
            *MEASURE_COLUMNS,
            "fetched_at",
            "reason",
            "original"
        )
    )


def find_duplicate_keys(vendor_bars_df: DataFrame) -> DataFrame:
    """Find bar keys that are duplicated within a vendor response, and count their distinct ``versions``.

    A first pass over a narrow projection finds the few duplicate keys. Their rows are materialized before
    aggregation; otherwise Spark would reuse the join's partitioning and keep each key in a single task.
    """
    duplicates_df = _get_run_responses(vendor_bars_df).join(
        materialize(_find_duplicate_response_keys(vendor_bars_df)),
        RESPONSE_KEY,
        "left_semi",
    )
    return (
        materialize(
            duplicates_df.select("delivery_id", *RESPONSE_KEY, *MEASURE_COLUMNS)
        )
        .distinct()
        .groupBy(*RESPONSE_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(F.struct(*MEASURE_COLUMNS)).alias("versions"),
            F.min("delivery_id").alias("first_delivery_id"),
            F.max("delivery_id").alias("last_delivery_id"),
        )
    )


def find_unlisted_symbols(
    vendor_bars_df: DataFrame, instruments_df: DataFrame
) -> DataFrame:
    """Find unlisted symbols in the deliveries, suggesting a listed one that differs only in case or padding, if any."""
    suggestions_df = instruments_df.groupBy(_normalize_symbol().alias("spelling")).agg(
        F.min("symbol").alias("suggestion")
    )
    return (
        flag_listed_symbols_skewed(
            vendor_bars_df.filter(F.col("symbol").isNotNull()), instruments_df
        )
        .filter(~F.col("is_listed"))
        .groupBy("symbol")
        .agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            F.count_distinct("run_id").alias("runs"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("spelling", _normalize_symbol())
        .join(suggestions_df, "spelling", "left")
        .drop("spelling")
    )


def _normalize_symbol() -> Column:
    return F.translate(F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase)
