"""Builders for test input rows with sensible defaults."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barforge.sources.inputs import INPUT_SCHEMAS
from tests.comparing import Record, records


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Record | tuple]
) -> DataFrame:
    """Build a DataFrame for an input table or DDL schema. All columns are nullable and default to null."""
    schema = INPUT_SCHEMAS.get(table_or_ddl, table_or_ddl)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def bar(
    symbol: str, day_number: int, close: float | None = 10.0, **overrides: object
) -> Record:
    """Build a bar row compatible with both the raw and published schemas."""
    return {
        "symbol": symbol,
        "trade_date": day(day_number),
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), close
        ),
        "volume": 100,
        "source": "archive",
        "raw_payload": "{}",
        "ingested_at": timestamp_at_hour(-24),
        "published_at": timestamp_at_hour(-24),
        **overrides,
    }


def make_bar_series(
    symbol: str, closes: Iterable[float | None], first: int = 1
) -> list[Record]:
    return [
        bar(symbol, day_number, close)
        for day_number, close in enumerate(closes, start=first)
    ]


def run(
    run_id: int,
    symbols: list[str | None] | None,
    first: int,
    last: int,
    **overrides: object
) -> Record:
    """Build a manual load run triggered at hour ``run_id``."""
    date_range = {"start_override": str(day(first)), "end_override": str(day(last))}
    return {
        "run_id": run_id,
        "desk": "desk",
        "symbols": symbols,
        **date_range,
        "triggered_at": timestamp_at_hour(run_id),
        **overrides,
    }


def make_delivery(
    delivery_id: int,
    run_id: int | None,
    symbol: str | None,
    day_number: int,
    **overrides: object
) -> Record:
    key_fields = {
        "delivery_id": delivery_id,
        "run_id": run_id,
        "symbol": symbol,
        "bar_date": day(day_number),
    }
    return {
        **key_fields,
        "close_price": 20.0,
        "volume": 5.0,
        "fetched_at": timestamp_at_hour(run_id or 0),
        **overrides,
    }


def make_batch(
    batch_id: int,
    symbol: str,
    first: int,
    last: int,
    days: Iterable[int],
    **overrides: object
) -> Record:
    """Build a bulk-load batch submitted at hour ``batch_id``, with every close price set to ``batch_id``."""
    return {
        "batch_id": batch_id,
        "symbol": symbol,
        "start_date": day(first),
        "end_date": day(last),
        "records": [
            json.dumps({"trade_date": str(day(day_number)), "close_price": batch_id})
            for day_number in days
        ],
        "submitted_at": timestamp_at_hour(batch_id),
        **overrides,
    }


def get_closes_by_key(bars_df: DataFrame) -> dict[tuple[str, int], float | None]:
    """Return close prices keyed by symbol and day number."""
    rows = records(bars_df)
    closes = {
        (row["symbol"], (row["trade_date"] - day(0)).days): row["close_price"]
        for row in rows
    }
    assert len(closes) == len(rows), "a key occurs twice"
    return closes
