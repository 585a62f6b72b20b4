"""Lineage events for the stages of the daily job."""

import logging
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, reduce
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.rows import first_matching_label, alias_columns, null_to_zero
from barforge.sources.tables import StoredTable, by_utc_day

log = logging.getLogger(__name__)

STAGES = ("write", "audit", "publish", "build_models")

_EVENT_SCHEMA = """
    run_id bigint, desk string, triggered_at timestamp, attempt int, stage_no int, stage string, try_no int,
    event_type string, inputs array<string>, outputs array<string>, error_text string, event_time timestamp"""


def get_run_event_log(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark,
        location,
        _EVENT_SCHEMA,
        ("run_id", "event_time"),
        by_utc_day("event_time"),
    )


def get_failed_stage() -> Column:
    """Return the stage in which a run failed based on its ``status``, or null if it did not fail."""
    status = F.col("status")
    return first_matching_label(
        {"audit": status == "audit_failed", "write": ~status.isin("ok", "published")}
    )


def build_failure_message() -> Column:
    """Build a run's failure message from its ``status`` and ``failed_rules``."""
    status = F.col("status")
    return (
        F.when(
            status == "audit_failed", F.concat(F.lit("Failed rules: "), "failed_rules")
        )
        .when(status == "load_failed", "A batch holds a trade date twice.")
        .when(get_failed_stage().isNotNull(), "The run has no usable dates or symbols.")
    )


def get_stage_datasets(stage: str) -> tuple[Column, Column]:
    """Return the input and output datasets of a stage."""
    inputs, outputs = {
        "write": (
            F.transform("symbols", lambda symbol: F.concat(F.lit("feed/"), symbol)),
            ["raw_bars"],
        ),
        "audit": (["raw_bars"], ["run_audits"]),
        "publish": (["raw_bars", "run_audits"], ["published_bars"]),
        "build_models": (
            ["published_bars"],
            ["staged_bars", "volatility_metrics", "daily_snapshot"],
        ),
    }[stage]
    return F.lit(inputs), F.lit(outputs)


@dataclass(frozen=True)
class _StageEvent:
    """A stage start or end event, with a snapshot of the job's runs at that time."""

    stage: str
    try_no: int
    is_start: bool
    error: str | None
    time: datetime
    runs: DataFrame


class RunRecorder:
    """Records start and end events for every stage that each run reaches.

    Events are written asynchronously as they occur and write errors are only logged, so lineage never blocks or
    fails a load. ``runs`` returns the job's runs with their current status. ``attempt`` numbers the job executions
    that logged events, and ``try_no`` numbers the tries of a stage within one attempt. Any ``published`` runs
    whose models were not built by an earlier attempt are included in the ``build_models`` stage again.
    """

    def __init__(
        self, events: StoredTable, runs: Callable[[], DataFrame], published: DataFrame
    ):
        self.events = events
        self.runs = runs
        self._published = published
        self._unwritten: deque[_StageEvent] = deque()
        self._writer = ThreadPoolExecutor(1)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._writer.shutdown()

    @contextmanager
    def stage(self, name: str, try_no: int = 1) -> Iterator[None]:
        """Record the enclosed block as a stage. An exception fails the stage for every run that reached it."""
        self._note(name, try_no, is_start=True)
        try:
            yield
        except BaseException as exc:
            self._note(name, try_no, is_start=False, error=format_error(exc))
            raise
        self._note(name, try_no, is_start=False)

    def _note(
        self, stage: str, try_no: int, is_start: bool, error: str | None = None
    ) -> None:
        self._unwritten.append(
            _StageEvent(stage, try_no, is_start, error, datetime.now(UTC), self.runs())
        )
        self._writer.submit(inheritable_thread_target(self.events.spark)(self._write))

    def _write(self) -> None:
        """Flush the buffered events. On failure, they stay buffered and are retried on the next flush."""
        if not (pending_events := self._unwritten.copy()):
            return
        try:
            self.events.append(
                reduce(DataFrame.unionByName, map(self._events_at, pending_events))
            )
        except Exception:
            log.warning(
                "Lineage events of this job could not be stored.", exc_info=True
            )
        else:
            for _ in pending_events:
                self._unwritten.popleft()

    @cached_property
    def _history(self) -> tuple[int, DataFrame]:
        """The current attempt number and the published runs from attempts since the last successful model build."""
        past_events = self.events.read()
        attempt = F.col("attempt")
        is_build_success = (F.col("stage") == STAGES[-1]) & (
            F.col("event_type") == "success"
        )
        last_attempt, last_completed = past_events.agg(
            null_to_zero(F.max(attempt)),
            null_to_zero(F.max(F.when(is_build_success, attempt))),
        ).first()
        events_since_build = past_events.filter(
            (attempt > last_completed) & F.lit(last_attempt > last_completed)
        )
        return last_attempt + 1, self._published.join(
            events_since_build.select("run_id").distinct().hint("merge"),
            "run_id",
            "left_semi",
        )

    def _events_at(self, event: _StageEvent) -> DataFrame:
        attempt, unbuilt_runs = self._history
        runs = event.runs
        previous_stages = STAGES[: STAGES.index(event.stage)]
        if event.stage == STAGES[-1]:
            runs = runs.unionByName(unbuilt_runs, allowMissingColumns=True)
        inputs, outputs = get_stage_datasets(event.stage)
        failed_in_stage = (get_failed_stage() == event.stage) & F.lit(
            not event.is_start
        )
        error = F.coalesce(
            F.when(failed_in_stage, build_failure_message()), F.lit(event.error)
        )
        event_columns = {
            "attempt": attempt,
            "stage_no": len(previous_stages) + 1,
            "stage": event.stage,
            "try_no": event.try_no,
            "event_type": (
                "start"
                if event.is_start
                else first_matching_label({"failure": error.isNotNull()}, "success")
            ),
            "inputs": inputs,
            "outputs": outputs,
            "error_text": error,
            "event_time": event.time,
        }
        reached_stage = get_failed_stage().isNull() | ~get_failed_stage().isin(
            *previous_stages
        )
        return runs.filter(reached_stage).select(
            "run_id", "desk", "triggered_at", *alias_columns(event_columns)
        )


def format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"
