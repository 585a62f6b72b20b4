"""Alerts for failed runs, written to an outbox table for any notifier to deliver."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.dates import format_utc_timestamp
from barforge.functions.rows import alias_columns
from barforge.monitoring.run_events import (
    STAGES,
    format_error,
    get_failed_stage,
    build_failure_message,
)
from barforge.sources.tables import StoredTable, by_utc_month

# Fallback values for events with null names.
DEFAULT_NAMES = {
    "dag_name": "unknown_dag",
    "run_name": "unknown_run",
    "task_name": "unknown_task",
}
# Tasks are retried once, so a failure is only final on the second attempt.
MAX_ATTEMPTS = 2

_RUN_KEY = ("dag_name", "run_name")
_ALERT_SCHEMA = """
    dag_name string, run_name string, task_name string, logical_date timestamp, failed_at timestamp,
    error_text string, failed_tasks bigint, message string"""
_RUN_ALERT_SCHEMA = """
    run_id bigint, desk string, triggered_at timestamp, stage string, cause string, error_text string,
    message string"""


def get_alert_outbox(spark: SparkSession, location: str) -> StoredTable:
    """Return the outbox for workflow-level alerts. Writes use ``insert_new``, so each run gets at most one alert."""
    return StoredTable(spark, location, _ALERT_SCHEMA, _RUN_KEY)


def get_run_outbox(spark: SparkSession, location: str) -> StoredTable:
    """Return the outbox for load run alerts, which holds at most one alert per run."""
    return StoredTable(
        spark, location, _RUN_ALERT_SCHEMA, ("run_id",), by_utc_month("triggered_at")
    )


def build_failed_task_alerts(
    task_events: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Build one alert per scheduler run, describing its earliest task failure with no retries left."""
    earliest_failure = F.min(
        F.struct("event_time", "event_id", "task_name", "logical_date", "error_text")
    )
    return _with_message(
        task_events.filter(
            (F.col("event_type") == "failure") & (F.col("attempt") >= max_attempts)
        )
        .fillna(DEFAULT_NAMES)
        .groupBy(*_RUN_KEY)
        .agg(
            earliest_failure.alias("earliest"),
            F.count_distinct("task_name").alias("failed_tasks"),
        )
        .select(
            *_RUN_KEY,
            "earliest.task_name",
            "earliest.logical_date",
            F.col("earliest.event_time").alias("failed_at"),
            "earliest.error_text",
            "failed_tasks",
        )
    )


def build_failed_run_alerts(failed_runs: DataFrame) -> DataFrame:
    """Build one alert per load run that failed due to bad data, with the failed stage and reason."""
    return _build_run_alerts(
        failed_runs, get_failed_stage(), F.lit("data"), build_failure_message()
    )


def build_interrupted_run_alerts(
    runs: DataFrame, stage: str, error: BaseException
) -> DataFrame:
    """Build one alert per run of a job that crashed in ``stage``.

    Runs that would have failed on bad data at or before that stage are reported as data failures, since fixing the
    crash would not make them succeed.
    """
    is_data_failure = get_failed_stage().isin(*STAGES[: STAGES.index(stage) + 1])
    return _build_run_alerts(
        runs,
        F.when(is_data_failure, get_failed_stage()).otherwise(stage),
        F.when(is_data_failure, "data").otherwise("crash"),
        F.when(is_data_failure, build_failure_message()).otherwise(format_error(error)),
    )


def build_crash_alert(
    spark: SparkSession,
    job_name: str,
    started_at: datetime,
    stage: str,
    error: BaseException,
) -> DataFrame:
    """Build a single alert for a job that failed with an exception, regardless of how many runs it included."""
    alert = {
        "dag_name": job_name,
        "run_name": started_at.isoformat(),
        "task_name": stage,
        "logical_date": started_at,
        "failed_at": datetime.now(UTC),
        "error_text": format_error(error),
        "failed_tasks": 1,
    }
    return _with_message(spark.range(1, numPartitions=1).select(*alias_columns(alert)))


def _build_run_alerts(
    runs: DataFrame, stage: Column, cause: Column, error_text: Column
) -> DataFrame:
    failure_columns = alias_columns(
        {"stage": stage, "cause": cause, "error_text": error_text}
    )
    headline = F.format_string("Run %d failed in stage %s.", "run_id", "stage")
    timestamp_line = F.concat(
        F.lit("Triggered at "),
        format_utc_timestamp(F.col("triggered_at")),
        F.lit(" UTC"),
    )
    message = F.concat_ws(
        "\n", headline, F.concat(F.lit("Desk "), "desk"), timestamp_line, "error_text"
    )
    return runs.select("run_id", "desk", "triggered_at", *failure_columns).withColumn(
        "message", message
    )


def _with_message(alerts: DataFrame) -> DataFrame:
    headline = F.format_string(
        "Task %s of %s failed in run %s.", "task_name", *_RUN_KEY
    )
    timestamp_line = F.concat(
        F.lit("Scheduled for "),
        format_utc_timestamp(F.col("logical_date")),
        F.lit(" UTC"),
    )
    return alerts.withColumn(
        "message", F.concat_ws("\n", headline, timestamp_line, "error_text")
    )
