"""Check that streaming jobs converge to the batch result despite out-of-order data and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barforge.runtime import new_scratch_path
from barforge.sources.inputs import read_input
from barforge.streaming.bars import ContinuousGate, RollingBands
from barforge.streaming.deliveries import (
    BreakoutAlerts,
    DeliveryLanding,
    HourlyQuality,
    QuoteBoard,
)
from barforge.streaming.tasks import FailureIncidents, TaskAttempts
from tests.builders import make_df, timestamp_at_hour
from tests.comparing import records

JOBS = {
    "stream_ingest_bars": DeliveryLanding,
    "stream_latest_bars": QuoteBoard,
    "stream_quality_windows": HourlyQuality,
    "stream_breakout_alerts": BreakoutAlerts,
    "stream_write_audit_publish": ContinuousGate,
    "stream_rolling_bands": RollingBands,
    "stream_task_attempts": TaskAttempts,
    "stream_failure_incidents": FailureIncidents,
}


def stop_and_resume(spark, data_dir, name):
    """Run a job on randomly ordered rows, fail it after its first merge, and resume with a new instance."""
    input_path = new_scratch_path(spark, "arrivals")
    state_path = new_scratch_path(spark, "state")
    failing_job = JOBS[name](spark, data_dir, state_path)
    resumed_job = JOBS[name](spark, data_dir, state_path)
    read_input(spark, data_dir, failing_job.input_table).repartition(
        2, F.rand(3)
    ).write.parquet(input_path)
    original_merge = failing_job.merge

    def merge_then_fail(batch):
        original_merge(batch)
        raise RuntimeError("stopped before the batch was marked as done")

    failing_job.merge = merge_then_fail
    with pytest.raises(StreamingQueryException, match="marked as done"):
        failing_job.drain(failing_job.watch(input_path, files_per_batch=1))
    return resumed_job.drain(resumed_job.watch(input_path, files_per_batch=1))


@pytest.fixture(scope="module")
def resumed(spark, data_dir, start_cases):
    return start_cases(partial(stop_and_resume, spark, data_dir))


def test_replay_delivers_all_rows_across_micro_batches(spark, data_dir):
    job = TaskAttempts(spark, data_dir)
    batch_sizes = []
    job.merge = lambda batch: batch_sizes.append(batch.count())
    job.replay()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == read_input(spark, data_dir, "task_events").count()


def test_late_failure_merges_two_incidents_across_midnight(spark, data_dir):
    job = FailureIncidents(spark, data_dir)
    for hours in ([23.25, 23.75, 24.75, 25.25, 70], [24.25]):
        events = [
            {
                "event_id": int(hour * 4),
                "event_type": "failure",
                "event_time": timestamp_at_hour(hour),
            }
            for hour in hours
        ]
        job.merge(make_df(spark, "task_events", events))
    actual = sorted(
        (row["first_failure"], row["last_failure"], row["failures"])
        for row in records(job.result())
    )
    assert actual == [
        (timestamp_at_hour(23.25), timestamp_at_hour(25.25), 5),
        (timestamp_at_hour(70), timestamp_at_hour(70), 1),
    ]
