"""Normalization of vendor deliveries into typed bars and raw records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from barforge.functions.dates import parse_date_prefix, utc_date
from barforge.functions.numbers import is_finite, nan_to_null, truncate_volume
from barforge.functions.payloads import raw_payload
from barforge.schemas import (
    DEFAULT_SOURCE,
    EMPTY_PAYLOAD,
    BAR_KEY,
    MEASURE_COLUMNS,
    MIN_CLOSE,
    PRICE_COLUMNS,
    RAW_SCHEMA,
    VENDOR_FIELDS,
)

# Later deliveries supersede earlier ones in this order.
ARRIVAL_ORDER = ("fetched_at", "delivery_id")


def clean_deliveries(vendor_bars: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return every row of the delivery log with a parsed trade date (null if unavailable) and cleaned measures.

    Rows are not deduplicated. Duplicates are exact copies, so callers select the columns they need and then
    apply ``distinct`` or a duplicate-insensitive aggregate.
    """
    return vendor_bars.select(
        "delivery_id",
        "run_id",
        "symbol",
        F.coalesce("bar_date", parse_date_prefix(F.col("bar_time"))).alias(
            "trade_date"
        ),
        *[nan_to_null(F.col(price)).alias(price) for price in PRICE_COLUMNS],
        truncate_volume(F.col("volume")).alias("volume"),
        "fetched_at",
        *extra_columns,
    )


def get_dated_deliveries(vendor_bars: DataFrame) -> DataFrame:
    """Return cleaned deliveries with a non-null trade date."""
    return clean_deliveries(vendor_bars).filter(F.col("trade_date").isNotNull())


def keyed_deliveries(vendor_bars: DataFrame) -> DataFrame:
    """Return cleaned deliveries with a complete bar key: a non-null symbol and trade date."""
    return get_dated_deliveries(vendor_bars).filter(F.col("symbol").isNotNull())


def get_priced_deliveries(vendor_bars: DataFrame) -> DataFrame:
    """Return keyed deliveries whose close is finite and meets the audit threshold ``MIN_CLOSE``."""
    close = F.col("close_price")
    return keyed_deliveries(vendor_bars).filter(is_finite(close) & (close >= MIN_CLOSE))


def get_latest_per_bar(
    deliveries: DataFrame, order_by: tuple[str, ...] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest row per bar key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [
        name for name in deliveries.columns if name not in (*BAR_KEY, *order_by)
    ]
    latest_record = F.max(F.struct(*order_by, *value_columns)).alias("newest")
    return deliveries.groupBy(*BAR_KEY).agg(latest_record).select(*BAR_KEY, "newest.*")


def with_provenance(bars: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Add the ``source`` tag and the ``raw_payload`` that records what was loaded."""
    return bars.withColumns({"source": F.lit(source), "raw_payload": raw_payload()})


def get_load_timestamp(load_time: datetime | None = None) -> Column:
    """Return a timestamp literal shared by all rows of a load, defaulting to the current UTC time."""
    return F.lit(load_time or datetime.now(UTC))


def to_raw_rows(bars: DataFrame, ingested_at: Column) -> DataFrame:
    """Convert cleaned vendor bars to the raw table's schema."""
    return (
        with_provenance(bars)
        .withColumn("ingested_at", ingested_at)
        .select(*RAW_SCHEMA.names)
    )


def to_published_rows(raw: DataFrame, published_at: Column) -> DataFrame:
    """Convert raw rows to the published table's schema, dropping the payload and adding ``published_at``."""
    return raw.select(
        *BAR_KEY, *MEASURE_COLUMNS, "source", published_at.alias("published_at")
    )


def normalize_deliveries(vendor_bars: DataFrame) -> DataFrame:
    """Return one typed raw record per dated delivery. The payload is built after deduplication to avoid shuffling it."""
    records = with_provenance(get_dated_deliveries(vendor_bars).distinct())
    return records.select(
        "delivery_id",
        "run_id",
        *BAR_KEY,
        *MEASURE_COLUMNS,
        "source",
        "raw_payload",
        "fetched_at",
    )


def with_own_names(vendor_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename vendor fields to the internal column names without changing values. Requires a ``symbol`` column.

    ``Date`` takes precedence over ``Datetime``. Missing measures are filled with nulls, and unknown columns are
    dropped unless listed in ``keep``.
    """
    date_field = next(
        (name for name in ("Date", "Datetime") if name in vendor_df.columns), None
    )
    if date_field is None:
        raise ValueError(
            f"A vendor frame needs a Date or Datetime column, but has {vendor_df.columns}."
        )
    measures = [
        (
            F.col(field) if field in vendor_df.columns else F.lit(None).cast("double")
        ).alias(measure)
        for measure, field in VENDOR_FIELDS.items()
    ]
    return vendor_df.select(
        *keep, "symbol", F.col(date_field).alias("trade_date"), *measures
    )


def normalize_vendor_bars(
    vendor_df: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rename, cast and clean the columns of a vendor DataFrame. Rows without a valid date are dropped."""
    bars = with_own_names(vendor_df, keep)
    trade_date = F.col("trade_date")
    volume = F.col("volume")
    is_timestamp = isinstance(bars.schema["trade_date"].dataType, TimestampType)
    is_integral = isinstance(bars.schema["volume"].dataType, IntegralType)
    return bars.withColumns(
        {
            "trade_date": (
                utc_date(trade_date)
                if is_timestamp
                else parse_date_prefix(trade_date.cast("string"))
            ),
            **{
                price: nan_to_null(F.col(price).cast("double"))
                for price in PRICE_COLUMNS
            },
            "volume": (
                volume.cast("bigint")
                if is_integral
                else truncate_volume(volume.cast("double"))
            ),
        }
    ).filter(trade_date.isNotNull())


def with_load_defaults(records: DataFrame) -> DataFrame:
    """Add default values for columns missing from the input schema. Nulls in existing columns are preserved."""
    if missing_keys := [name for name in BAR_KEY if name not in records.columns]:
        raise ValueError(f"Records need the key columns {missing_keys}.")
    defaults = {
        **{
            name: F.lit(None).cast(RAW_SCHEMA[name].dataType)
            for name in MEASURE_COLUMNS
        },
        "source": F.lit(DEFAULT_SOURCE),
        "raw_payload": F.lit(EMPTY_PAYLOAD),
    }
    return records.select(
        "*",
        *[
            value.alias(name)
            for name, value in defaults.items()
            if name not in records.columns
        ],
    )
