"""Named queries that replay an input table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from barforge.streaming.bars import ContinuousGate, RollingBands
from barforge.streaming.deliveries import (
    BreakoutAlerts,
    DeliveryLanding,
    HourlyQuality,
    QuoteBoard,
)
from barforge.streaming.tasks import FailureIncidents, TaskAttempts


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table of deduplicated deliveries that have a trade date."""
    return DeliveryLanding(spark, data_dir).replay()


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and its percent change from the previous trading day."""
    return QuoteBoard(spark, data_dir).replay()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly defect counts for the vendor feed."""
    return HourlyQuality(spark, data_dir).replay()


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per delivery whose close is outside the latest published bands before its trade date."""
    return BreakoutAlerts(spark, data_dir).replay()


def stream_write_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published table after applying write-audit-publish to each load run as it arrives."""
    return ContinuousGate(spark, data_dir).replay()


def stream_rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics model, updated incrementally as published bars arrive in any order."""
    return RollingBands(spark, data_dir).replay()


def stream_task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, outcome and duration of every task attempt."""
    return TaskAttempts(spark, data_dir).replay()


def stream_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each task's failures across all workflows into incidents, so that an outage raises a single alert."""
    return FailureIncidents(spark, data_dir).replay()
