"""End-to-end orchestration of the scheduled daily job."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barforge.monitoring.alerts import (
    MAX_ATTEMPTS,
    build_crash_alert,
    build_failed_run_alerts,
    build_interrupted_run_alerts,
)
from barforge.monitoring.run_events import RunRecorder
from barforge.plans.load import LoadJob, get_failed_runs, get_published_runs
from barforge.plans.refresh import Refresh, build_models
from barforge.plans.warehouse import DEFAULT_NAME, Warehouse, open_warehouse
from barforge.quality.rule_table import build_gate_suite, read_suite
from barforge.quality.rules import Rule
from barforge.quality.suites import SCOPE_SUITE
from barforge.runtime import tidy_scratch
from barforge.sources.inputs import read_input, read_inputs

log = logging.getLogger(__name__)

JOB_NAME = "daily_job"


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    name: str = DEFAULT_NAME,
    refresh: Refresh = Refresh.FULL,
    suite: str | None = None,
    retry: Sequence[int] = (),
    suite_only: bool = False,
    rerun_at: datetime | None = None,
) -> Warehouse:
    """Execute the runs in ``input_dir`` against the warehouse in ``output_dir``, creating it if needed.

    ``input_dir`` must contain ``load_runs`` and ``vendor_bars``. If it also contains ``raw_bars`` or
    ``published_bars``, a new warehouse is seeded from them. ``suite`` names a suite in the ``audit_rules`` input that
    runs must also pass; with ``suite_only`` it replaces the built-in value checks. ``retry`` and ``rerun_at``
    reprocess failed runs; see ``LoadJob``.
    """
    warehouse = open_warehouse(spark, output_dir, input_dir, name)
    with _alert_on_error(warehouse, "prepare"):
        inputs = read_inputs(spark, input_dir, "load_runs", "vendor_bars")
        rules = load_audit_rules(spark, input_dir, suite, suite_only)
    load_and_refresh(warehouse, *inputs, refresh, rules, retry, rerun_at)
    return warehouse


def load_audit_rules(
    spark: SparkSession, input_dir: str, suite: str | None, suite_only: bool = False
) -> Sequence[Rule]:
    """Return the built-in rules plus a stored suite. Unknown names raise, so a typo is not treated as an empty suite."""
    if suite is None:
        return SCOPE_SUITE
    rule_table = read_input(spark, input_dir, "audit_rules")
    if suite_only:
        return build_gate_suite(rule_table, suite)
    if not (stored_rules := read_suite(rule_table, suite)):
        raise ValueError(f"audit_rules has no suite called {suite!r}.")
    return [*SCOPE_SUITE, *stored_rules]


def load_and_refresh(
    warehouse: Warehouse,
    load_runs: DataFrame,
    vendor_bars: DataFrame,
    refresh: Refresh = Refresh.FULL,
    rules: Sequence[Rule] = SCOPE_SUITE,
    retry: Sequence[int] = (),
    rerun_at: datetime | None = None,
) -> None:
    """Write, audit and publish pending runs, alert on failed ones and rebuild the models.

    A stage that raises is retried once. If the retry fails, an alert is recorded for the job and for each of its runs
    that has none yet, and the exception propagates. Alerts and models are derived from persisted state rather than
    from this call's results, so calling it again after an interruption at any stage completes them.
    """
    with tidy_scratch(warehouse.spark):
        with _alert_on_error(warehouse, "prepare"):
            job = LoadJob(warehouse, load_runs, vendor_bars, rules, retry, rerun_at)
        with RunRecorder(
            warehouse.run_events, lambda: job.outcomes, get_published_runs(warehouse)
        ) as recorder:
            stage_runner = partial(_run_stage, job, recorder)
            job.run(stage_runner)
            with _alert_on_error(warehouse, "alert"):
                _alert_failed_runs(warehouse)
            stage_runner("build_models", partial(build_models, warehouse, refresh))


def _run_stage(
    job: LoadJob, recorder: RunRecorder, name: str, work: Callable[[], object]
) -> None:
    for attempt in range(1, MAX_ATTEMPTS):
        try:
            with recorder.stage(name, attempt):
                work()
            return
        except Exception as error:
            log.warning("Stage %s crashed and is tried again: %s", name, error)
    with _alert_on_error(job.warehouse, name, job), recorder.stage(name, MAX_ATTEMPTS):
        work()


def _alert_failed_runs(warehouse: Warehouse) -> None:
    """Alert on newly failed runs. The outbox tracks the last processed run log version to avoid rescanning old failures."""
    latest_version = warehouse.run_log.current().number
    processed_version = warehouse.alerts.current().built_from or 0
    if processed_version != latest_version:
        warehouse.alerts.insert_new(
            build_failed_run_alerts(get_failed_runs(warehouse, processed_version)),
            built_from=latest_version,
        )


@contextmanager
def _alert_on_error(
    warehouse: Warehouse, stage: str, job: LoadJob | None = None
) -> Iterator[None]:
    """Record any exception raised by the block in the alert outboxes, then re-raise it."""
    started_at = datetime.now(UTC)
    try:
        yield
    except Exception as error:
        with _log_and_suppress_errors(f"The alert for a crash in stage {stage}"):
            warehouse.job_alerts.append(
                build_crash_alert(warehouse.spark, JOB_NAME, started_at, stage, error)
            )
        if job and job.has_work:
            with _log_and_suppress_errors(
                f"The alerts for the runs stopped in stage {stage}"
            ):
                warehouse.alerts.insert_new(
                    build_interrupted_run_alerts(job.outcomes, stage, error)
                )
        raise


@contextmanager
def _log_and_suppress_errors(subject: str) -> Iterator[None]:
    """Log and suppress a write failure so that it does not hide the original error."""
    try:
        yield
    except Exception:
        log.warning("%s could not be stored.", subject, exc_info=True)
