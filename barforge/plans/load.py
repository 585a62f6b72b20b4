"""Write-audit-publish: the quality gate between vendor deliveries and the published table.

The result is equivalent to executing the runs sequentially, but without looping over them. Each symbol and day
is assigned to the latest run that covers it, so every table is written once for all runs.
Runs and their logs compress too well for Spark's file-based size estimates, so joins to them use sort-merge hints.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.rows import null_to_zero
from barforge.operators.batches import (
    BATCH_KEY,
    build_batch_bars,
    prefilter_by_runs,
    summarize_batches,
)
from barforge.operators.normalize import to_published_rows, to_raw_rows, with_provenance
from barforge.operators.runs import RUN_ORDER, resolve_runs, build_run_windows
from barforge.operators.scopes import filter_inside_owner_masks, get_effective_masks
from barforge.plans.replace import replace_masked_rows
from barforge.plans.warehouse import Warehouse
from barforge.quality.rules import Rule
from barforge.quality.run_audits import evaluate_runs, report_evaluated_runs
from barforge.quality.suites import SCOPE_SUITE
from barforge.runtime import (
    materialize,
    materialize_bucketed,
    materialize_with_count,
    materialize_with_metrics,
    side_by_side,
)

log = logging.getLogger(__name__)

# A run takes effect at its trigger time, and a rerun at the time it is requested.
_EFFECTIVE_ORDER = ("effective_at", *RUN_ORDER)
# A job has at most one bar per requested symbol and day, so small jobs need few buckets.
_DAYS_PER_BUCKET = 400_000
# Upper bound on the bucket count, unless the session has more shuffle partitions than this.
_HIGH_BUCKET_COUNT = 512

StageRunner = Callable[[str, Callable[[], object]], object]


class LoadJob:
    """A single attempt to process the ``load_runs`` that the warehouse has not finished.

    The constructor materializes these runs and their batches in scratch storage so that all stages see the same data.
    Bars are bucketed by batch, and only those written to a table are shuffled again.

    A run is finished only after its last write, and every write is idempotent, so a job interrupted at any
    point is resumed by starting a new one. Runs may arrive out of order: a late-arriving run does not overwrite
    days already written by newer runs.

    Failed runs are reprocessed only on request, using the deliveries available at that time. Runs whose ids are in
    ``retry`` keep their original order. With ``rerun_at``, the job processes only the runs that failed to load or
    failed their audit; their rows get that timestamp and they are ordered after every finished run, so each replaces
    its entire window. The logs retain the outcome and audit results of every pass.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_runs: DataFrame,
        vendor_bars: DataFrame,
        rules: Sequence[Rule] = SCOPE_SUITE,
        retry: Sequence[int] = (),
        rerun_at: datetime | None = None,
    ):
        self.warehouse = warehouse
        self.rules = rules
        self._loaded_at = effective_at = F.col("triggered_at")
        is_pending = (F.col("pass_no") == 1) | F.col("run_id").isin(*retry)
        if rerun_at:
            self._loaded_at = F.lit(rerun_at)
            effective_at = _get_time_after_finished_runs(warehouse, rerun_at)
            is_pending = F.col("last_status").isin("load_failed", "audit_failed")
        self.runs, (min_run_id, max_run_id, min_effective_micros, requested_days) = (
            materialize_with_metrics(
                _get_unpublished_runs(warehouse, resolve_runs(load_runs))
                .filter(is_pending)
                .drop("last_status"),
                F.min("run_id"),
                F.max("run_id"),
                F.unix_micros(F.min(effective_at)),
                null_to_zero(
                    F.sum(
                        F.size("symbols").cast("bigint")
                        * (F.abs(F.datediff("end_date", "start_date")) + 1)
                    )
                ),
            )
        )
        self.has_work = min_run_id is not None
        # The run id and effective time filters are pushed down to the scans, so daily runs avoid reading the full history.
        deliveries = vendor_bars.filter(
            F.col("run_id").between(F.lit(min_run_id), F.lit(max_run_id))
        )
        if rerun_at:
            # Failed runs are scattered across the id range, so the range filter alone is not selective.
            deliveries = prefilter_by_runs(deliveries, self.runs)
        self._not_older = F.col("effective_at") >= F.timestamp_micros(
            F.lit(min_effective_micros).cast("bigint")
        )
        self.windows = build_run_windows(self.runs).withColumn(
            "effective_at", effective_at
        )
        shuffle_partitions = int(
            warehouse.spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = min(
            max(shuffle_partitions, _HIGH_BUCKET_COUNT),
            1 + requested_days // _DAYS_PER_BUCKET,
        )
        self.bars = materialize_bucketed(
            build_batch_bars(self.windows, deliveries, num_buckets),
            num_buckets,
            BATCH_KEY,
        )
        # Each run's status and failed rules as known so far; the audit fills in the rest.
        self.outcomes = self.runs.withColumn("failed_rules", F.lit(None).cast("string"))
        self._approved: DataFrame | None = None

    def run(
        self, stage_runner: StageRunner = lambda _name, stage_fn: stage_fn()
    ) -> None:
        """Run all three stages by passing each name and callable to ``stage_runner``. The callables are safe to retry.

        The audit reads the materialized batches, so it runs concurrently with the raw write. The audit stage itself
        is entered only after the write has succeeded.
        """

        def try_early_audit() -> None:
            # On failure, the audit stage retries, so any error is attributed to that stage.
            with suppress(Exception):
                self.audit()

        stage_runner(
            "write",
            partial(side_by_side, self.warehouse.spark, self.write, try_early_audit),
        )
        stage_runner("audit", self.audit)
        stage_runner("publish", self.publish)

    def write(self) -> None:
        """Replace each batch's window in the raw table, including rows with invalid values."""
        if not self.has_work:
            self.warehouse.raw.create()
            return
        load_log = self.warehouse.load_log
        is_loadable = ~F.col("refused")
        batches = materialize(summarize_batches(self.windows, self.bars))
        masks, _ = side_by_side(
            self.warehouse.spark,
            partial(
                self._days_won,
                batches.filter(is_loadable),
                load_log.read().filter(is_loadable),
            ),
            partial(load_log.upsert, batches),
        )
        replace_masked_rows(
            self.warehouse.raw,
            masks,
            to_raw_rows(self._bars_in(masks), self._loaded_at),
        )

    def audit(self) -> None:
        """Evaluate the rules for every loaded run, store the results and determine what can be published."""
        if self._approved is not None or not self.has_work:
            return
        self.outcomes, failed_count = materialize_with_count(
            evaluate_runs(self.runs, self.bars, self.rules), ~_is_published()
        )
        if failed_count:
            log.warning(
                "%d runs publish nothing; %s will say why.",
                failed_count,
                self.warehouse.run_log.location,
            )
        self._approved, _ = side_by_side(
            self.warehouse.spark,
            partial(
                self._days_won,
                _filter_published_windows(self.windows, self.outcomes),
                get_published_windows(self.warehouse),
            ),
            partial(
                self.warehouse.run_audits.upsert,
                report_evaluated_runs(self.outcomes, self.rules),
            ),
        )

    def publish(self) -> None:
        """Replace the windows of passing runs in the published table, and mark all runs as finished."""
        if not self.has_work:
            self.warehouse.published.create()
            return
        if self._approved is None:
            raise RuntimeError("Runs must be audited before they are published.")
        rows = to_published_rows(
            with_provenance(self._bars_in(self._approved)), self._loaded_at
        )
        replace_masked_rows(self.warehouse.published, self._approved, rows)
        self.warehouse.run_log.upsert(self.outcomes)

    def _days_won(self, windows: DataFrame, applied_windows: DataFrame) -> DataFrame:
        masks = get_effective_masks(
            windows, applied_windows.filter(self._not_older), _EFFECTIVE_ORDER
        )
        return materialize(masks.drop("effective_at", "triggered_at"))

    def _bars_in(self, masks: DataFrame) -> DataFrame:
        return filter_inside_owner_masks(self.bars, masks, BATCH_KEY)


def get_published_windows(warehouse: Warehouse) -> DataFrame:
    """Return the windows of all finished runs that passed their audit."""
    return _filter_published_windows(
        warehouse.load_log.read(), warehouse.run_log.read()
    )


def get_published_runs(warehouse: Warehouse) -> DataFrame:
    """Return the finished runs that passed their audit."""
    return warehouse.run_log.read().filter(_is_published())


def get_finished_runs(warehouse: Warehouse, since_version: int = 0) -> DataFrame:
    """Return the outcome of each finished run's latest pass.

    Only the monthly run log partitions modified after ``since_version`` are read.
    """
    is_latest_pass = F.col("pass_no") == F.max("pass_no").over(
        Window.partitionBy("run_id")
    )
    passes = warehouse.run_log.read_written_since(since_version)
    return (
        passes.withColumn("is_last", is_latest_pass).filter("is_last").drop("is_last")
    )


def get_failed_runs(warehouse: Warehouse, since_version: int = 0) -> DataFrame:
    """Return the runs from ``get_finished_runs`` that were not published, each with its status and failed rules."""
    return get_finished_runs(warehouse, since_version).filter(~_is_published())


def get_unfinished_runs(warehouse: Warehouse) -> DataFrame:
    """Return the runs that started writing to the raw table but were interrupted before finishing."""
    started_runs = warehouse.load_log.read().select(*RUN_ORDER).distinct()
    return started_runs.join(warehouse.run_log.read(), "run_id", "left_anti")


def _is_published() -> Column:
    return F.col("status") == "published"


def _get_unpublished_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Return the runs not yet published, with their next ``pass_no`` and their ``last_status``, if any."""
    passes_by_run = warehouse.run_log.read().groupBy("run_id")
    latest_passes = passes_by_run.agg(
        F.max("pass_no").alias("pass_no"),
        F.max_by("status", "pass_no").alias("last_status"),
    )
    return (
        runs.join(latest_passes.hint("merge"), "run_id", "left")
        .filter(~F.col("last_status").eqNullSafe("published"))
        .withColumn("pass_no", null_to_zero("pass_no") + 1)
    )


def _get_time_after_finished_runs(
    warehouse: Warehouse, requested_at: datetime
) -> Column:
    """Return the later of ``requested_at`` and one microsecond after the latest trigger time of any finished run."""
    (max_trigger_micros,) = (
        warehouse.run_log.read().agg(F.unix_micros(F.max("triggered_at"))).first()
    )
    return F.greatest(
        F.lit(requested_at),
        F.timestamp_micros(F.lit(max_trigger_micros).cast("bigint") + 1),
    )


def _filter_published_windows(windows: DataFrame, outcomes: DataFrame) -> DataFrame:
    return windows.join(
        outcomes.filter(_is_published()).hint("merge"), list(RUN_ORDER), "left_semi"
    )
