"""Test backfilling dataset version lineage from the scheduler's event log."""

from barforge.monitoring.queries import backfill_dataset_lineage
from tests.builders import make_df, timestamp_at_hour


def make_event(task_name, event_type, hour, inputs=None, outputs=None):
    attempt_key = {
        "dag_name": "desk",
        "run_name": "run",
        "task_name": task_name,
        "attempt": 1,
    }
    return {
        **attempt_key,
        "event_type": event_type,
        "event_time": timestamp_at_hour(hour),
        "inputs": inputs,
        "outputs": outputs,
    }


def test_lineage_backfill_records_input_versions_and_is_idempotent(spark, tmp_path):
    events = [
        make_event("a", "success", 1, outputs=["feed"]),
        make_event("b", "success", 2, outputs=["feed"]),
        # Version 2 of the feed is written exactly when task c starts, so c reads version 1.
        make_event("c", "start", 2),
        make_event("c", "success", 3, ["feed", None, "feed"], ["raw"]),
        make_event("c", "success", 9, ["raw"]),
        # Failure takes precedence on a timestamp tie, so task d writes nothing. Task e ends before it starts (clock skew).
        make_event("d", "success", 4, ["feed"], ["raw"]),
        make_event("d", "failure", 4),
        make_event("e", "start", 8),
        make_event("e", "success", 5, ["feed", "raw", "notes"], ["raw"]),
    ]
    make_df(spark, "task_events", events * 2).write.parquet(
        f"{tmp_path}/task_events.parquet"
    )
    for _ in range(2):
        lineage_df = backfill_dataset_lineage(
            spark, str(tmp_path), f"{tmp_path}/lineage"
        )
    assert sorted(row[:5] for row in lineage_df.collect()) == [
        ("raw", 1, "feed", 1, True),
        ("raw", 1, "raw", None, True),
        ("raw", 2, "feed", 2, False),
        ("raw", 2, "notes", None, False),
        ("raw", 2, "raw", 1, True),
    ]
