"""Streaming jobs that maintain the bar tables and their metrics."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barforge.models.layers import metrics
from barforge.operators.normalize import get_latest_per_bar
from barforge.operators.reach import MONTHLY_COUNTS_SCHEMA, count_monthly_bars
from barforge.plans.daily import load_audit_rules
from barforge.plans.load import LoadJob
from barforge.plans.refresh import update_model_incrementally
from barforge.plans.warehouse import Warehouse, open_warehouse
from barforge.schemas import BAR_KEY
from barforge.sources.inputs import read_input
from barforge.sources.tables import BY_TRADE_MONTH, StoredTable
from barforge.streaming.base import StreamJob


class ContinuousGate(StreamJob):
    """Writes, audits and publishes load runs to the warehouse at ``location`` as they arrive, in any order.

    A run's deliveries must already be in the delivery log when the run arrives. The rules of a stored
    ``suite`` are reloaded for each micro-batch.
    """

    name = "gate"
    input_table = "load_runs"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        location: str | None = None,
        suite: str | None = None,
    ):
        super().__init__(spark, data_dir, location)
        self.suite = suite

    @cached_property
    def warehouse(self) -> Warehouse:
        return open_warehouse(self.spark, self.location, self.data_dir)

    def merge(self, batch_df: DataFrame) -> None:
        rules = load_audit_rules(self.spark, self.data_dir, self.suite)
        LoadJob(
            self.warehouse,
            batch_df.distinct(),
            read_input(self.spark, self.data_dir, "vendor_bars"),
            rules,
        ).run()

    def result(self) -> DataFrame:
        return self.warehouse.published.read()


class RollingBands(StreamJob):
    """Maintains the metrics model from a stream of published bars, recomputing rows affected by late data.

    If a bar has several versions, the most recently published one is used regardless of arrival order.
    """

    name = "rolling_bands"
    input_table = "published_bars"

    @cached_property
    def closes(self) -> StoredTable:
        schema = (
            "symbol string, trade_date date, close_price double, published_at timestamp"
        )
        return self._table("closes", schema, BAR_KEY, BY_TRADE_MONTH)

    @cached_property
    def census(self) -> StoredTable:
        return self._table("census", MONTHLY_COUNTS_SCHEMA, BAR_KEY, BY_TRADE_MONTH)

    @cached_property
    def metrics(self) -> StoredTable:
        schema = """
            symbol string, trade_date date, close_price double, sma_20 double, volatility double,
            window_size bigint, upper_band double, lower_band double, percent_b double"""
        return self._table("metrics", schema, BAR_KEY, BY_TRADE_MONTH)

    def merge(self, batch_df: DataFrame) -> None:
        incoming_df = batch_df.select(*self.closes.schema.names)
        self.closes.rewrite(
            incoming_df,
            lambda existing_df: get_latest_per_bar(
                existing_df.unionByName(incoming_df), ("published_at",)
            ),
        )
        self.census.rewrite(
            batch_df,
            lambda _existing_df: count_monthly_bars(self.closes.read(touched=batch_df)),
        )
        update_model_incrementally(
            self.metrics, metrics, self.closes, self.census.read(), changed=batch_df
        )

    def result(self) -> DataFrame:
        return self.metrics.read()
