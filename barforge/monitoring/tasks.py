"""Task attempts and failure incidents from the scheduler's event log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import time_bucket
from barforge.functions.rows import first_matching_label
from barforge.monitoring.alerts import DEFAULT_NAMES

ATTEMPT_KEY = ("dag_name", "run_name", "task_name", "attempt")
INCIDENT_GAP_SECONDS = 30 * 60

_EVENT_TIME_COLUMNS = {
    "start": "started_at",
    "success": "succeeded_at",
    "failure": "failed_at",
}


def get_attempt_times(task_events: DataFrame) -> DataFrame:
    """Return the earliest start, success and failure time per attempt, skipping events with a null key column."""
    event_type = F.col("event_type")
    time_columns = [
        F.when(event_type == event, F.col("event_time")).alias(name)
        for event, name in _EVENT_TIME_COLUMNS.items()
    ]
    return merge_attempt_times(
        task_events.filter(event_type.isin(*_EVENT_TIME_COLUMNS))
        .dropna(subset=ATTEMPT_KEY)
        .select(*ATTEMPT_KEY, *time_columns)
    )


def merge_attempt_times(attempt_times: DataFrame) -> DataFrame:
    """Merge partial results of ``get_attempt_times``. Row order and duplicates do not affect the result."""
    return attempt_times.groupBy(*ATTEMPT_KEY).agg(
        *[F.min(name).alias(name) for name in _EVENT_TIME_COLUMNS.values()]
    )


def get_attempt_outcomes(attempt_times: DataFrame) -> DataFrame:
    """Return each attempt's outcome and timing from its earliest terminal event. Ties resolve to failure."""
    ended_at = F.least("succeeded_at", "failed_at")
    outcome_conditions = {
        "unfinished": ended_at.isNull(),
        "failure": ended_at == F.col("failed_at"),
    }
    return attempt_times.select(
        *ATTEMPT_KEY,
        "started_at",
        ended_at.alias("ended_at"),
        first_matching_label(outcome_conditions, otherwise="success").alias("outcome"),
        ((F.unix_micros(ended_at) - F.unix_micros("started_at")) / 1e6).alias(
            "duration_seconds"
        ),
    )


def get_task_failures(task_events: DataFrame) -> DataFrame:
    """Return the deduplicated failure events across all attempts."""
    return (
        task_events.filter(F.col("event_type") == "failure")
        .select("event_id", "task_name", "dag_name", "event_time")
        .fillna(DEFAULT_NAMES["task_name"], subset="task_name")
        .distinct()
    )


def get_incident_gap() -> Column:
    """Return the maximum interval between consecutive failures in the same incident."""
    return F.make_dt_interval(secs=F.lit(INCIDENT_GAP_SECONDS))


def incidents(failures: DataFrame) -> DataFrame:
    """Sessionize each task's failures into incidents, starting a new one whenever the incident gap is exceeded.

    Failures in the same gap-sized time bucket always belong to one incident, so the window sorts buckets rather
    than individual failures. This avoids a skewed partition when one task fails across all workflows.
    """
    bucketed_failures = failures.withColumn(
        "slot", time_bucket(F.col("event_time"), INCIDENT_GAP_SECONDS)
    )
    task_window = Window.partitionBy("task_name").orderBy("slot")
    bucket_incidents = (
        bucketed_failures.groupBy("task_name", "slot")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn(
            "follows_pause",
            F.col("first") > F.lag("last").over(task_window) + get_incident_gap(),
        )
        .select(
            "task_name",
            "slot",
            F.count_if("follows_pause").over(task_window).alias("incident"),
        )
    )
    return (
        bucketed_failures.join(bucket_incidents, ["task_name", "slot"])
        .groupBy("task_name", "incident")
        .agg(
            F.min("event_time").alias("first_failure"),
            F.max("event_time").alias("last_failure"),
            F.count("*").alias("failures"),
            F.count_distinct("dag_name").alias("workflows"),
        )
        .drop("incident")
    )
