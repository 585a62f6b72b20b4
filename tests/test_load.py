"""Tests for the write-audit-publish flow and the daily job that runs it."""

from itertools import count
from math import inf

import pytest

from barforge.monitoring.lineage import compute_rebuild_order
from barforge.plans.daily import JOB_NAME, load_and_refresh, run_daily
from barforge.plans.load import LoadJob, get_failed_runs, get_unfinished_runs
from barforge.plans.upsert import MergeCounts, merge_deliveries
from barforge.plans.warehouse import Warehouse, create_scratch_warehouse
from barforge.quality.rule_table import build_gate_suite
from barforge.quality.run_audits import EverySymbolDelivered
from barforge.quality.suites import SCOPE_SUITE
from barforge.sources import tables
from tests.builders import (
    bar,
    get_closes_by_key,
    make_delivery,
    make_df,
    timestamp_at_hour,
    run,
)
from tests.comparing import assert_same_rows, records

RUNS = [
    run(1, ["A", "B"], 1, 2),
    run(2, ["A", "C"], 2, 3),
    run(3, ["A", "D"], 4, 4),
    run(4, ["A"], 9, 8),
    run(5, ["E"], 1, 1),
]
DELIVERIES = [
    # Run 1 passes. Its only bar is delivered twice with the same ID, and B has no deliveries.
    *[make_delivery(1, 1, "A", 2)] * 2,
    # Run 2 has one invalid bar among its symbols.
    make_delivery(2, 2, "A", 2, close_price=21.0),
    make_delivery(3, 2, "C", 3, close_price=0.0, volume=-1.0),
    # Run 3 has a duplicate (symbol, date) key. Run 4 has a reversed date range, and run 5 has no deliveries.
    make_delivery(4, 3, "A", 4),
    make_delivery(5, 3, "A", 4),
    make_delivery(6, 3, "D", 4),
]
INITIAL_BARS = [bar("A", 1), bar("A", 4), bar("B", 1), bar("E", 1)]
EXPECTED_RAW_CLOSES = {("A", 2): 21.0, ("A", 4): 10.0, ("C", 3): 0.0, ("D", 4): 20.0}
EXPECTED_PUBLISHED_CLOSES = {("A", 2): 20.0, ("A", 4): 10.0, ("E", 1): 10.0}


class Stop(Exception):
    pass


def create_seeded_warehouse(spark):
    warehouse = create_scratch_warehouse(spark)
    warehouse.raw.overwrite(make_df(spark, "raw_bars", INITIAL_BARS))
    warehouse.published.overwrite(make_df(spark, "published_bars", INITIAL_BARS))
    return warehouse


def inputs(spark, runs=RUNS, deliveries=DELIVERIES):
    return make_df(spark, "load_runs", runs), make_df(spark, "vendor_bars", deliveries)


def inject_failure_before_commit(patch, table, times=inf):
    """Make writes to a table fail after the data files are written but before the commit."""
    create_text = tables.create_text
    attempt_counter = count(1)

    def failing_create_text(spark, location, text):
        if location.startswith(f"{table.location}/") and next(attempt_counter) <= times:
            raise Stop(location)
        create_text(spark, location, text)

    patch.setattr(tables, "create_text", failing_create_text)


@pytest.fixture(scope="module")
def finished(spark):
    warehouse = create_seeded_warehouse(spark)
    load_and_refresh(warehouse, *inputs(spark))
    return warehouse


def test_invalid_rows_stay_in_raw_and_only_passing_runs_are_published(finished):
    assert get_closes_by_key(finished.raw.read()) == EXPECTED_RAW_CLOSES
    assert get_closes_by_key(finished.published.read()) == EXPECTED_PUBLISHED_CLOSES
    assert get_closes_by_key(finished.snapshot.read()) == EXPECTED_PUBLISHED_CLOSES


def test_failed_runs_report_failed_rules_and_raise_alerts(finished):
    assert {
        row["run_id"]: (row["status"], row["failed_rules"])
        for row in records(get_failed_runs(finished))
    } == {
        2: ("audit_failed", "close_min,volume_min"),
        3: ("load_failed", None),
        4: ("invalid", None),
        5: ("audit_failed", "row_count"),
    }
    alerts = {row["run_id"]: row["message"] for row in records(finished.alerts.read())}
    assert alerts.keys() == {2, 3, 4, 5}
    assert "close_min,volume_min" in alerts[2]


def test_ten_audit_results_are_stored_per_loaded_run(finished):
    assert dict(finished.run_audits.read().groupBy("run_id").count().collect()) == {
        1: 10,
        2: 10,
        5: 10,
    }


def test_lineage_records_every_stage_each_run_reached(finished):
    events_df = finished.run_events.read()
    events_by_run = {}
    for row in records(events_df.orderBy("stage_no", "event_time")):
        events_by_run.setdefault(row["run_id"], []).append(
            f"{row['stage']} {row['event_type']}"
        )
    stages = ["write", "audit", "publish", "build_models"]
    assert events_by_run[1] == [
        f"{stage} {event}" for stage in stages for event in ("start", "success")
    ]
    assert (
        events_by_run[2]
        == events_by_run[5]
        == ["write start", "write success", "audit start", "audit failure"]
    )
    assert events_by_run[3] == events_by_run[4] == ["write start", "write failure"]
    rebuild_order = {
        row["dataset"]: row["wave"] for row in records(compute_rebuild_order(events_df))
    }
    assert (
        rebuild_order["feed/A"]
        < rebuild_order["raw_bars"]
        < rebuild_order["published_bars"]
        < rebuild_order["daily_snapshot"]
    )


def test_job_is_idempotent_and_tolerates_lineage_write_failure(
    spark, finished, monkeypatch
):
    checked_tables = (
        finished.raw,
        finished.published,
        finished.snapshot,
        finished.run_log,
    )
    versions_before = [table.current() for table in checked_tables]
    inject_failure_before_commit(monkeypatch, finished.run_events)
    load_and_refresh(finished, *inputs(spark))
    assert [table.current() for table in checked_tables] == versions_before
    assert finished.alerts.read().count() == 4


def test_job_resumed_after_crash_at_each_write_matches_uninterrupted_job(
    spark, finished, monkeypatch
):
    seeded_warehouse = create_seeded_warehouse(spark)
    table_names = [
        "load_log",
        "raw",
        "run_audits",
        "published",
        "run_log",
        "alerts",
        "snapshot",
    ]
    for name in table_names:
        warehouse = Warehouse(spark, seeded_warehouse.location, seeded_warehouse.name)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            inject_failure_before_commit(patch, getattr(warehouse, name))
            load_and_refresh(warehouse, *inputs(spark))
        if name == "published":
            assert get_closes_by_key(warehouse.published.read()) == get_closes_by_key(
                make_df(spark, "published_bars", INITIAL_BARS)
            )
            assert {row.run_id for row in get_unfinished_runs(warehouse).collect()} == {
                1,
                2,
                3,
                5,
            }

    load_and_refresh(warehouse, *inputs(spark))
    for name in set(table_names) - {"alerts"}:
        assert_same_rows(
            getattr(warehouse, name).read(), getattr(finished, name).read()
        )

    # Each run keeps only the alert raised at the first crash.
    expected_causes = {1: "crash", 2: "crash", 3: "data", 4: "data", 5: "crash"}
    run_alerts = warehouse.alerts.read().select("run_id", "cause", "stage").collect()
    assert sorted(run_alerts) == [
        (*run_cause, "write") for run_cause in expected_causes.items()
    ]
    job_alerts = warehouse.job_alerts.read().orderBy("failed_at").collect()
    crashed_tasks = [
        row.task_name
        for row in job_alerts
        if row.dag_name == JOB_NAME and row.error_text.startswith("Stop")
    ]
    assert crashed_tasks == [
        "write",
        "write",
        "audit",
        "publish",
        "publish",
        "alert",
        "build_models",
    ]

    outcomes_by_attempt = {}
    for row in (
        warehouse.run_events.read()
        .filter("run_id = 1 AND event_type != 'start'")
        .orderBy("stage_no")
        .collect()
    ):
        outcomes_by_attempt.setdefault(row.attempt, []).append(
            row.event_type == "success"
        )
    assert outcomes_by_attempt == {
        1: [False, False],
        2: [False, False],
        3: [True, False, False],
        4: [True, True, False, False],
        5: [True, True, False, False],
        6: [True, True, True],
        7: [False, False],
        8: [True],
    }
    assert warehouse.run_events.read().filter("attempt > 6").select(
        "stage"
    ).distinct().collect() == [("build_models",)]


def test_stage_that_succeeds_on_retry_raises_no_alert(spark, warehouse, monkeypatch):
    inject_failure_before_commit(monkeypatch, warehouse.published, times=1)
    load_and_refresh(warehouse, *inputs(spark, RUNS[:1]))
    assert get_closes_by_key(warehouse.snapshot.read()) == {("A", 2): 20.0}
    assert warehouse.alerts.read().isEmpty() and warehouse.job_alerts.read().isEmpty()
    end_events_df = warehouse.run_events.read().filter(
        "stage = 'publish' AND event_type != 'start'"
    )
    assert dict(end_events_df.select("try_no", "event_type").collect()) == {
        1: "failure",
        2: "success",
    }


def test_alert_write_failures_do_not_mask_original_error(spark, warehouse, monkeypatch):
    for table in (warehouse.load_log, warehouse.alerts, warehouse.job_alerts):
        inject_failure_before_commit(monkeypatch, table)
    with pytest.raises(Stop, match="load_log"):
        load_and_refresh(warehouse, *inputs(spark, RUNS[:1]))


def test_reruns_overwrite_bars_from_later_runs_and_log_every_pass(spark, warehouse):
    runs = [
        run(1, ["A"], 1, 3),
        run(2, ["A"], 2, 4),
        run(3, ["B"], 1, 1),
        run(4, ["A"], 9, 8),
    ]
    later_deliveries = [make_delivery(i, 2, "A", i, close_price=2.0) for i in (2, 3, 4)]
    LoadJob(
        warehouse,
        *inputs(
            spark,
            runs,
            [make_delivery(1, 1, "A", 2, close_price=0.0), *later_deliveries],
        ),
    ).run()
    # The rerun timestamp precedes the trigger time of run 2, and run 5 has not had its first pass.
    corrected_inputs = inputs(
        spark,
        [*runs, run(5, ["A"], 1, 1)],
        [make_delivery(5, 1, "A", 2, close_price=1.0)],
    )
    LoadJob(warehouse, *corrected_inputs, rerun_at=timestamp_at_hour(1.5)).run()

    assert (
        get_closes_by_key(warehouse.raw.read())
        == get_closes_by_key(warehouse.published.read())
        == {("A", 2): 1.0, ("A", 4): 2.0}
    )
    assert {row["published_at"] for row in records(warehouse.published.read())} == {
        timestamp_at_hour(1.5),
        timestamp_at_hour(2),
    }
    assert sorted(
        warehouse.run_log.read().select("run_id", "pass_no", "status").collect()
    ) == [
        (1, 1, "audit_failed"),
        (1, 2, "published"),
        (2, 1, "published"),
        (3, 1, "audit_failed"),
        (3, 2, "audit_failed"),
        (4, 1, "invalid"),
    ]
    audits_df = warehouse.run_audits.read().filter(
        "run_id = 1 AND rule_name = 'close_min'"
    )
    assert dict(audits_df.select("pass_no", "success").collect()) == {1: False, 2: True}
    assert sorted(row.run_id for row in get_failed_runs(warehouse).collect()) == [3, 4]
    assert [
        row.run_id
        for row in LoadJob(
            warehouse, *corrected_inputs, rerun_at=timestamp_at_hour(1.5)
        ).runs.collect()
    ] == [3]


def test_stored_suite_blocks_run_until_corrected_and_retried(spark, tmp_path):
    def run_with_delivery(delivery, **options):
        input_dir = tmp_path / f"input-{len(list(tmp_path.iterdir()))}"
        rule = {
            "rule_id": 7,
            "suite": "desk",
            "kind": "between",
            "target_column": "close_price",
            "max_value": 50.0,
        }
        rows_by_table = {
            "load_runs": [run(1, ["A"], 1, 1)],
            "vendor_bars": [delivery],
            "audit_rules": [rule],
        }
        for name, rows in rows_by_table.items():
            make_df(spark, name, rows).write.parquet(f"{input_dir}/{name}.parquet")
        return run_daily(
            spark, str(input_dir), str(tmp_path / "market"), "retried", **options
        )

    with pytest.raises(ValueError, match="no suite called 'typo'"):
        run_with_delivery(make_delivery(1, 1, "A", 1), suite="typo")
    warehouse = run_with_delivery(
        make_delivery(1, 1, "A", 1, close_price=2000.0), suite="desk"
    )
    assert get_failed_runs(warehouse).select("run_id", "failed_rules").collect() == [
        (1, "7")
    ]
    assert not LoadJob(warehouse, *inputs(spark, RUNS[:1])).has_work
    run_with_delivery(make_delivery(2, 1, "A", 1), suite="desk", retry=[1])
    assert (
        get_closes_by_key(warehouse.raw.read())
        == get_closes_by_key(warehouse.snapshot.read())
        == {("A", 1): 20.0}
    )
    assert not LoadJob(warehouse, *inputs(spark, RUNS[:1]), retry=[1]).has_work


@pytest.mark.parametrize(
    ("suite", "failed"),
    [
        ("lenient", {1: None, 2: None, 5: "row_count"}),
        ("capped", {1: None, 2: "2", 5: "row_count"}),
        ("broken", {1: "3", 2: "3", 5: "row_count,3"}),
        (
            "absent",
            {
                1: "suite_has_rules",
                2: "suite_has_rules",
                5: "row_count,suite_has_rules",
            },
        ),
    ],
)
def test_stored_suite_replaces_default_value_rules(spark, warehouse, suite, failed):
    stored_rules = [
        (1, "lenient", "not_null", "close_price"),
        *[(2, "capped", "between", "close_price", None, 20.0)] * 2,
        (3, "broken", "between", "source"),
    ]
    job = LoadJob(
        warehouse,
        *inputs(spark),
        build_gate_suite(make_df(spark, "audit_rules", stored_rules), suite),
    )
    job.audit()
    assert (
        dict(
            job.outcomes.filter("run_id IN (1, 2, 5)")
            .select("run_id", "failed_rules")
            .collect()
        )
        == failed
    )


def test_late_arriving_run_does_not_overwrite_newer_bars_or_restore_deleted_ones(
    spark, warehouse
):
    deliveries = [make_delivery(i, 1, "A", i, close_price=1.0) for i in (1, 2, 3)]
    deliveries.append(make_delivery(4, 2, "A", 2, close_price=2.0))
    for load_run in (run(2, ["A"], 2, 3), run(1, ["A"], 1, 3)):
        LoadJob(warehouse, *inputs(spark, [load_run], deliveries)).run()
    assert (
        get_closes_by_key(warehouse.raw.read())
        == get_closes_by_key(warehouse.published.read())
        == {("A", 1): 1.0, ("A", 2): 2.0}
    )


def test_stricter_suite_fails_run_with_undelivered_symbol(spark, warehouse):
    rules = [*SCOPE_SUITE, EverySymbolDelivered("all_symbols")]
    job = LoadJob(warehouse, *inputs(spark, RUNS[:2]), rules)
    job.audit()
    failed_rules_by_run = dict(job.outcomes.select("run_id", "failed_rules").collect())
    assert failed_rules_by_run == {1: "all_symbols", 2: "close_min,volume_min"}


def test_publish_requires_audit(spark, warehouse):
    with pytest.raises(RuntimeError, match="must be audited"):
        LoadJob(warehouse, *inputs(spark)).publish()


def test_merge_deliveries_counts_rows_and_is_idempotent(spark, warehouse):
    warehouse.raw.overwrite(
        make_df(
            spark,
            "raw_bars",
            [bar("A", 1), bar("A", 2, ingested_at=timestamp_at_hour(1)), bar("B", 50)],
        )
    )
    deliveries_df = make_df(
        spark, "vendor_bars", [make_delivery(i, 1, "A", i) for i in (1, 2, 3)]
    )
    assert merge_deliveries(warehouse, deliveries_df) == MergeCounts(
        inserted=1, updated=1, untouched=2
    )
    assert merge_deliveries(warehouse, deliveries_df) == MergeCounts(
        inserted=0, updated=0, untouched=4
    )
    assert get_closes_by_key(warehouse.raw.read()) == {
        ("A", 1): 20,
        ("A", 2): 10,
        ("A", 3): 20,
        ("B", 50): 10,
    }
