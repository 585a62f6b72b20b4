"""Streaming jobs that consume vendor deliveries.

A redelivered record is an exact duplicate, so deduplication only needs to check that record's partition.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge.analytics.bands import find_band_breaches, get_effective_bands
from barforge.functions.numbers import percent_change
from barforge.monitoring.feed import flag_delivery_defects, hourly_quality
from barforge.operators.normalize import (
    get_dated_deliveries,
    get_latest_per_bar,
    get_priced_deliveries,
)
from barforge.operators.series import is_last, get_latest_rows, lag_by_date
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY
from barforge.sources.inputs import read_input
from barforge.sources.tables import (
    BY_TRADE_MONTH,
    StoredTable,
    by_hash,
    by_utc_day,
    by_utc_month,
)
from barforge.streaming.base import StreamJob

_DELIVERY_KEY = ("delivery_id",)


class DeliveryLanding(StreamJob):
    """Normalizes, deduplicates and stores every delivery that has a trade date."""

    name = "landing"
    input_table = "vendor_bars"

    @cached_property
    def deliveries(self) -> StoredTable:
        schema = """
            delivery_id bigint, run_id bigint, symbol string, trade_date date, open_price double,
            high_price double, low_price double, close_price double, volume bigint, fetched_at timestamp"""
        return self._table(
            "deliveries", schema, _DELIVERY_KEY, by_utc_day("fetched_at")
        )

    def merge(self, batch_df: DataFrame) -> None:
        self.deliveries.insert_new(get_dated_deliveries(batch_df).distinct())

    def result(self) -> DataFrame:
        return self.deliveries.read()


class HourlyQuality(StreamJob):
    """Maintains hourly defect counts. Days affected by a micro-batch are recomputed from the stored deliveries."""

    name = "hourly_quality"
    input_table = "vendor_bars"

    @cached_property
    def seen(self) -> StoredTable:
        schema = """
            delivery_id bigint, fetched_at timestamp, undated boolean, null_symbols boolean,
            null_closes boolean, low_closes boolean, negative_volumes boolean"""
        return self._table("seen", schema, _DELIVERY_KEY, by_utc_day("fetched_at"))

    @cached_property
    def hours(self) -> StoredTable:
        schema = """
            window_start timestamp, deliveries bigint, undated bigint, null_symbols bigint,
            null_closes bigint, low_closes bigint, negative_volumes bigint, passed boolean"""
        return self._table(
            "hours", schema, ("window_start",), by_utc_month("window_start")
        )

    def merge(self, batch_df: DataFrame) -> None:
        self.seen.insert_new(flag_delivery_defects(batch_df))
        self.hours.upsert(materialize(hourly_quality(self.seen.read(touched=batch_df))))

    def result(self) -> DataFrame:
        return self.hours.read()


class QuoteBoard(StreamJob):
    """Maintains each symbol's latest close and percent change, keeping only its two latest trading days as state."""

    name = "quote_board"
    input_table = "vendor_bars"
    buckets = 8

    @cached_property
    def quotes(self) -> StoredTable:
        schema = """
            symbol string, trade_date date, close_price double, volume bigint, delivery_id bigint,
            fetched_at timestamp"""
        return self._table("quotes", schema, BAR_KEY, by_hash("symbol", self.buckets))

    def merge(self, batch_df: DataFrame) -> None:
        incoming_df = get_priced_deliveries(batch_df).select(*self.quotes.schema.names)
        self.quotes.rewrite(
            incoming_df,
            lambda existing_df: get_latest_rows(
                get_latest_per_bar(existing_df.unionByName(incoming_df)), 2
            ),
        )

    def result(self) -> DataFrame:
        lag_cols = {
            "previous_date": lag_by_date("trade_date"),
            "previous_close": lag_by_date("close_price"),
        }
        change_pct = percent_change(F.col("previous_close"), F.col("close_price"))
        return (
            self.quotes.read()
            .withColumns({**lag_cols, "is_last": is_last()})
            .filter("is_last")
            .select(
                *BAR_KEY,
                "close_price",
                "volume",
                "delivery_id",
                *lag_cols,
                change_pct.alias("change_pct")
            )
        )


class BreakoutAlerts(StreamJob):
    """Writes one alert per delivery whose close is outside the latest published bands before its trade date."""

    name = "breakout_alerts"
    input_table = "vendor_bars"

    @cached_property
    def bands(self) -> StoredTable:
        schema = "symbol string, trade_date date, band_date date, upper_band double, lower_band double"
        return self._table("bands", schema, BAR_KEY, BY_TRADE_MONTH)

    @cached_property
    def alerts(self) -> StoredTable:
        schema = """
            delivery_id bigint, symbol string, trade_date date, close_price double, side string,
            band_date date, upper_band double, lower_band double"""
        return self._table("alerts", schema, _DELIVERY_KEY, BY_TRADE_MONTH)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Precompute bands from the current published bars so micro-batches can reuse them, then start the query."""
        self.bands.overwrite(
            get_effective_bands(read_input(self.spark, self.data_dir, "published_bars"))
        )
        return super().start(stream_df, trigger_interval)

    def merge(self, batch_df: DataFrame) -> None:
        deliveries_df = get_priced_deliveries(batch_df)
        self.alerts.insert_new(
            materialize(
                find_band_breaches(
                    deliveries_df, self.bands.read(touched=deliveries_df)
                )
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
