"""Column groups and declared schemas for the bar tables.

A *bar* is one symbol's open, high, low, close and volume on one trading day. Stored bars are unique by
``BAR_KEY``, so each symbol has at most one row per day regardless of table size. Operations partitioned by
symbol rely on this bound. It does not apply to logs, where a symbol can appear any number of times.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")
INDICATOR_COLUMNS = ("sma_20", "volatility", "upper_band", "lower_band", "percent_b")

# Defaults for records with no source or payload, and the minimum close price that passes the audit.
DEFAULT_SOURCE = "vendor"
EMPTY_PAYLOAD = "{}"
MIN_CLOSE = 0.01

# Map each measure column to its field name in vendor files and in the raw bar payload.
VENDOR_FIELDS = dict(zip(MEASURE_COLUMNS, ("Open", "High", "Low", "Close", "Volume")))
PAYLOAD_FIELDS = dict(zip(MEASURE_COLUMNS, ("open", "high", "low", "close", "volume")))

_BAR_FIELDS = [
    StructField("symbol", StringType(), nullable=False),
    StructField("trade_date", DateType(), nullable=False),
    *[StructField(name, DoubleType()) for name in PRICE_COLUMNS],
    StructField("volume", LongType()),
]

RAW_SCHEMA = StructType(
    [
        *_BAR_FIELDS,
        StructField("source", StringType(), nullable=False),
        StructField("raw_payload", StringType(), nullable=False),
        StructField("ingested_at", TimestampType(), nullable=False),
    ]
)

PUBLISHED_SCHEMA = StructType(
    [
        *_BAR_FIELDS,
        StructField("source", StringType(), nullable=False),
        StructField("published_at", TimestampType(), nullable=False),
    ]
)

SNAPSHOT_SCHEMA = StructType(
    [
        *_BAR_FIELDS,
        *[
            StructField(name, DoubleType())
            for name in ("daily_range", "daily_return_pct", *INDICATOR_COLUMNS)
        ],
        StructField("data_source", StringType(), nullable=False),
        StructField("published_at", TimestampType(), nullable=False),
    ]
)
