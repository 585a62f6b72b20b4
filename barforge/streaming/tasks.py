"""Streaming jobs that consume scheduler events."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.monitoring.tasks import (
    ATTEMPT_KEY,
    get_attempt_outcomes,
    get_attempt_times,
    merge_attempt_times,
    get_incident_gap,
    incidents,
    get_task_failures,
)
from barforge.runtime import materialize, materialize_with_metrics
from barforge.sources.tables import StoredTable, by_hash, by_utc_day
from barforge.streaming.base import StreamJob


class TaskAttempts(StreamJob):
    """Matches the start and end events of each task attempt.

    Run names are shared across workflows and few are active at once, so a micro-batch affects only a few buckets.
    """

    name = "task_attempts"
    input_table = "task_events"
    buckets = 256

    @cached_property
    def attempts(self) -> StoredTable:
        schema = """
            dag_name string, run_name string, task_name string, attempt int, started_at timestamp,
            succeeded_at timestamp, failed_at timestamp"""
        return self._table(
            "attempts", schema, ATTEMPT_KEY, by_hash("run_name", self.buckets)
        )

    def merge(self, batch_df: DataFrame) -> None:
        incoming_df = get_attempt_times(batch_df)
        self.attempts.rewrite(
            incoming_df,
            lambda existing_df: merge_attempt_times(
                existing_df.unionByName(incoming_df)
            ),
        )

    def result(self) -> DataFrame:
        return get_attempt_outcomes(self.attempts.read())


class FailureIncidents(StreamJob):
    """Sessionizes failures into incidents, recomputing only the time ranges that new failures can affect."""

    name = "failure_incidents"
    input_table = "task_events"

    @cached_property
    def failures(self) -> StoredTable:
        schema = (
            "event_id bigint, task_name string, dag_name string, event_time timestamp"
        )
        return self._table("failures", schema, ("event_id",), by_utc_day("event_time"))

    @cached_property
    def incidents(self) -> StoredTable:
        schema = "task_name string, first_failure timestamp, last_failure timestamp, failures bigint, workflows bigint"
        return self._table(
            "incidents",
            schema,
            ("task_name", "first_failure"),
            by_utc_day("first_failure"),
        )

    def merge(self, batch_df: DataFrame) -> None:
        incoming_df = get_task_failures(batch_df)
        self.failures.insert_new(incoming_df)
        ranges_df = materialize(self._affected(incoming_df))
        since, until = F.col("since"), F.col("until")
        partition_timestamps = F.explode(
            F.array_append(F.sequence(since, until, F.expr("INTERVAL 12 HOURS")), until)
        )

        failures_df = self.failures.read(
            touched=ranges_df.select(partition_timestamps.alias("event_time"))
        )
        recomputed_df = incidents(
            failures_df.join(ranges_df, "task_name").filter(
                F.col("event_time").between(since, until)
            )
        )

        def replace_affected_incidents(existing_df: DataFrame) -> DataFrame:
            is_unaffected = since.isNull() | ~F.col("first_failure").between(
                since, until
            )
            unaffected_df = (
                existing_df.join(ranges_df, "task_name", "left")
                .filter(is_unaffected)
                .drop("since", "until")
            )
            return unaffected_df.unionByName(recomputed_df)

        self.incidents.rewrite(
            ranges_df.select(partition_timestamps.alias("first_failure")),
            replace_affected_incidents,
        )

    def result(self) -> DataFrame:
        return self.incidents.read()

    def _affected(self, incoming_df: DataFrame) -> DataFrame:
        """Return the time range of each task's new failures, extended to cover overlapping or adjacent incidents."""
        range_aggs = [F.min("since").alias("since"), F.max("until").alias("until")]
        event_time = F.col("event_time")
        new_ranges_df = (
            incoming_df.withColumns({"since": event_time, "until": event_time})
            .groupBy("task_name")
            .agg(*range_aggs)
        )
        new_ranges_df, (earliest_micros,) = materialize_with_metrics(
            new_ranges_df, F.unix_micros(F.min("since"))
        )
        first_failure = F.col("first_failure")
        last_failure = F.col("last_failure")
        adjacent_df = (
            self.incidents.read()
            # A literal bound is pushed down to the scan, which can then skip files of incidents that ended earlier.
            .filter(
                last_failure
                >= F.timestamp_micros(F.lit(earliest_micros).cast("bigint"))
                - get_incident_gap()
            )
            .join(new_ranges_df, "task_name")
            .filter(
                (first_failure <= F.col("until") + get_incident_gap())
                & (last_failure >= F.col("since") - get_incident_gap())
            )
            .select(
                "task_name", first_failure.alias("since"), last_failure.alias("until")
            )
        )
        return (
            new_ranges_df.unionByName(adjacent_df).groupBy("task_name").agg(*range_aggs)
        )
