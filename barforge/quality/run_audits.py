"""Data quality audits for scopes and load runs. All runs are evaluated in a single pass over the bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.functions.dates import utc_date, week_start
from barforge.functions.rows import first_matching_label, null_to_zero
from barforge.operators.batches import BATCH_KEY
from barforge.operators.instruments import flag_listed_symbols
from barforge.operators.normalize import with_provenance
from barforge.operators.runs import build_run_windows, filter_valid_runs
from barforge.operators.scopes import (
    Scope,
    clip_windows,
    count_flagged_days,
    filter_by_months,
    inside,
    build_monthly_flag_masks,
    month_pieces,
)
from barforge.quality.audit import Audit, audit_rows
from barforge.quality.rules import InSet, ForbiddenCondition, Rule
from barforge.quality.suites import RAW_SUITE, SCOPE_SUITE, SYMBOL_IN_SET
from barforge.runtime import materialize_with_metrics
from barforge.schemas import BAR_KEY, RAW_SCHEMA

OUTCOME_COLUMNS = ("run_id", "status", "failed_rules", "loaded_rows", "published_rows")

# Evaluated alongside the suite so that a single pass determines the run's outcome.
_REPEATED_DAY = ForbiddenCondition("repeated_day", "repeated")


class EverySymbolDelivered(Rule):
    """Optional rule for load jobs that requires at least one bar for every symbol in a run.

    Without it, a passing run deletes the published rows in its window for any symbol the vendor sent no data for.
    """

    def succeeds(
        self, schema: StructType, row_count: Column, violation_count: Column
    ) -> Column:
        return null_to_zero("delivered_symbols") == F.size("symbols")


def audit_single_scope(
    raw_df: DataFrame,
    scope: Scope,
    instruments: DataFrame | None = None,
    rules: Sequence[Rule] = RAW_SUITE,
) -> DataFrame:
    """Audit one scope of the raw table, validating symbols against ``instruments`` if given, else the scope's list."""
    scoped_df = raw_df.filter(scope.contains())
    if instruments is not None:
        return audit_rows(
            flag_listed_symbols(scoped_df, instruments),
            [*rules, SYMBOL_IN_SET],
            raw_df.schema,
        )
    if scope.symbols:
        rules = [*rules, InSet(SYMBOL_IN_SET.name, "symbol", scope.symbols)]
    return audit_rows(scoped_df, rules)


def aggregate_scope_metrics(
    audit: Audit, runs: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return each valid run with audit metrics for its scope. A stored row counts toward every run that covers it.

    Bars are pre-aggregated to one row per symbol and month before any shuffle, and run windows are clipped to the
    months the table spans. Only months with duplicate keys are aggregated at daily grain.
    """
    flags = audit.marks()
    has_duplicates = F.col("repeats_day")
    date_bounds = F.unix_date(F.min("month")), F.unix_date(F.last_day(F.max("month")))
    monthly_df, (duplicate_month_count, first_day, last_day) = materialize_with_metrics(
        build_monthly_flag_masks(raw_df, flags),
        F.count_if(has_duplicates),
        *date_bounds
    )
    monthly_windows_df = month_pieces(
        clip_windows(build_run_windows(runs), first_day, last_day)
    ).drop("triggered_at")
    counts_df = count_flagged_days(
        monthly_df.filter(~has_duplicates), monthly_windows_df, list(flags)
    )
    if duplicate_month_count:
        daily_df = audit.tally(
            filter_by_months(
                raw_df, monthly_df.filter(has_duplicates), duplicate_month_count
            ),
            BAR_KEY,
        )
        counts_df = counts_df.unionByName(
            inside(daily_df, monthly_windows_df).drop("trade_date")
        )
    return filter_valid_runs(runs).join(
        audit.add_up(counts_df, ["run_id"]), "run_id", "left"
    )


def audit_stored_scopes(
    runs: DataFrame,
    raw_df: DataFrame,
    instruments: DataFrame,
    rules: Sequence[Rule] = SCOPE_SUITE,
) -> DataFrame:
    """Audit the current raw table and return one result per valid run and rule."""
    audit = Audit(rules, raw_df.schema)
    return _build_run_report(
        audit,
        aggregate_scope_metrics(audit, runs, flag_listed_symbols(raw_df, instruments)),
    )


def count_scope_rows(runs: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count the rows in each valid run's scope as ``raw_rows``."""
    audit = Audit([], raw_df.schema)
    metrics_df = aggregate_scope_metrics(audit, runs, raw_df)
    return metrics_df.select(
        "run_id",
        "triggered_at",
        "start_date",
        "end_date",
        audit.row_count.alias("raw_rows"),
    )


def evaluate_runs(
    runs: DataFrame, bars: DataFrame, rules: Sequence[Rule] = SCOPE_SUITE
) -> DataFrame:
    """Return each resolved run with its outcome and audit metrics.

    A run overwrites its entire scope, so immediately after the write the scope contains exactly that run's batch in
    ``bars``. Auditing the batch gives the same result as running it in isolation, regardless of later overwrites.
    ``status`` is set to 'invalid', 'load_failed', 'audit_failed' or 'published'.
    """
    audit = Audit([*rules, _REPEATED_DAY], RAW_SCHEMA)
    # Batches are joined on their run's symbols, which are also the audit's allowed set, so every row is listed.
    batch_df = with_provenance(bars).withColumns(
        {"ingested_at": F.col("triggered_at"), "is_listed": F.lit(True)}
    )
    failure_conditions = {
        "invalid": F.col("status") != "ok",
        "load_failed": audit.offenders(_REPEATED_DAY) > 0,
        "audit_failed": F.col("failed_rules").isNotNull(),
    }
    loaded_rows_agg = F.sum(
        F.when(audit.succeeds(_REPEATED_DAY), audit.row_count)
    ).alias("loaded_rows")
    metrics_df = audit.add_up(
        audit.tally(batch_df, BATCH_KEY),
        ["run_id"],
        loaded_rows_agg,
        F.count("*").alias("delivered_symbols"),
    )
    loaded_rows = null_to_zero("loaded_rows")
    return (
        runs.join(metrics_df.hint("merge"), "run_id", "left")
        .withColumn("failed_rules", audit.failed_rules())
        .withColumn(
            "status", first_matching_label(failure_conditions, otherwise="published")
        )
        .withColumns(
            {
                "failed_rules": F.when(
                    F.col("status") == "audit_failed", F.col("failed_rules")
                ),
                "loaded_rows": loaded_rows,
                "published_rows": F.when(
                    F.col("status") == "published", loaded_rows
                ).otherwise(0),
            }
        )
    )


def report_evaluated_runs(
    evaluated_df: DataFrame, rules: Sequence[Rule] = SCOPE_SUITE
) -> DataFrame:
    """Return one result per rule, with ``pass_no``, for each run that reached the audit step of ``evaluate_runs``."""
    audited_df = evaluated_df.filter(F.col("status").isin("audit_failed", "published"))
    return _build_run_report(Audit(rules, RAW_SCHEMA), audited_df, "pass_no")


def _build_run_report(audit: Audit, metrics_df: DataFrame, *keep: str) -> DataFrame:
    date_cols = [F.col(name).cast("string") for name in ("start_date", "end_date")]
    run_name = F.concat_ws("_", *date_cols, F.lit("raw_validation"))
    return audit.report(
        metrics_df, "run_id", "triggered_at", *keep, run_name.alias("run_name")
    )


def compute_weekly_failure_rates(history_df: DataFrame) -> DataFrame:
    """Compute failure rates per rule and UTC week from the run audit history."""
    return history_df.groupBy(
        week_start(utc_date(F.col("triggered_at"))).alias("week_start"), "rule_name"
    ).agg(
        F.count("*").alias("audits"),
        F.count_if(~F.col("success")).alias("failures"),
        F.avg((~F.col("success")).cast("double")).alias("failure_rate"),
        null_to_zero(F.sum("unexpected_count")).alias("unexpected_rows"),
    )
