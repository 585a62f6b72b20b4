"""Named queries that audit tables and diagnose data quality issues."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.defaults import REPUBLISH_SCOPE, SECOND_REVIEW_TIMESTAMP
from barforge.operators.batches import build_batch_bars
from barforge.operators.instruments import flag_listed_symbols_skewed
from barforge.operators.normalize import (
    to_raw_rows,
    clean_deliveries,
    get_dated_deliveries,
)
from barforge.operators.runs import resolve_runs, build_run_windows
from barforge.operators.scopes import Scope
from barforge.plans.audits import run_scope_audits, run_table_audit
from barforge.plans.warehouse import create_scratch_warehouse
from barforge.quality.audit import Audit, audit_rows
from barforge.quality.coverage import compute_coverage, reconcile
from barforge.quality.deliveries import (
    find_duplicate_keys,
    validate_deliveries,
    find_unlisted_symbols,
)
from barforge.quality.prices import (
    find_stale_price_streaks,
    find_invalid_bars,
    find_payload_mismatches,
    profile_measures,
    detect_spikes,
)
from barforge.quality.rule_table import audit_by_rule_table
from barforge.quality.rules import Between, ColumnSet, NotNull, RowCount, UniqueKey
from barforge.quality.run_audits import (
    OUTCOME_COLUMNS,
    audit_single_scope,
    count_scope_rows,
    evaluate_runs,
    compute_weekly_failure_rates,
)
from barforge.quality.suites import RAW_SUITE, SYMBOL_IN_SET, VALUE_SUITE, get_raw_rules
from barforge.runtime import materialize, new_scratch_path
from barforge.schemas import BAR_KEY, RAW_SCHEMA
from barforge.sources.constraints import constraint_violations
from barforge.sources.inputs import input_path, read_input, read_inputs
from barforge.sources.tables import overwrite_table


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the nine ``RAW_SUITE`` rules on the whole raw table without persisting the results."""
    return audit_rows(
        _read_with_inferred_schema(spark, data_dir, "raw_bars"), RAW_SUITE
    )


def audit_raw_table(
    spark: SparkSession, data_dir: str, run_name: str = "raw_validation"
) -> DataFrame:
    """Audit the whole raw table, store the report under ``run_name`` and log a warning if any rules fail."""
    return run_table_audit(
        create_scratch_warehouse(spark),
        _read_with_inferred_schema(spark, data_dir, "raw_bars"),
        run_name,
    ).report


def store_audit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw table and the pending deliveries under separate run names, and return the audit history."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_table_audit(warehouse, "raw_bars", "stored")
    run_table_audit(warehouse, _read_deliveries_as_raw(spark, data_dir), "delivered")
    return warehouse.table_audits.read()


def audit_scope(
    spark: SparkSession, data_dir: str, scope: Scope = REPUBLISH_SCOPE
) -> DataFrame:
    """Evaluate all ten rules on one scope of the raw table, typically before republishing it."""
    raw_df, instruments_df = read_inputs(spark, data_dir, "raw_bars", "instruments")
    return audit_single_scope(raw_df, scope, instruments_df)


def audit_run_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all ten rules on each run's scope of the stored raw table, and store the results per run."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_scope_audits(
        warehouse, *read_inputs(spark, data_dir, "load_runs", "instruments")
    )
    run_audits_df = warehouse.run_audits.read()
    return run_audits_df.select(
        "run_id", "rule_name", "run_name", "row_count", "unexpected_count", "success"
    )


def audit_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the early runs, then all runs, and return the weekly failure rates of the combined history."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    runs_df, instruments_df = read_inputs(spark, data_dir, "load_runs", "instruments")
    run_scope_audits(
        warehouse,
        runs_df.filter(F.col("triggered_at") < SECOND_REVIEW_TIMESTAMP),
        instruments_df,
    )
    run_scope_audits(warehouse, runs_df, instruments_df)
    return compute_weekly_failure_rates(warehouse.run_audits.read())


def audit_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-defined rules in ``audit_rules`` on the raw table."""
    return audit_by_rule_table(*read_inputs(spark, data_dir, "raw_bars", "audit_rules"))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each load and return its status, failed rules, and loaded and published row counts."""
    load_runs_df, vendor_bars_df = read_inputs(
        spark, data_dir, "load_runs", "vendor_bars"
    )
    runs_df = resolve_runs(load_runs_df)
    return evaluate_runs(
        runs_df,
        build_batch_bars(build_run_windows(runs_df), vendor_bars_df),
        VALUE_SUITE,
    ).select(*OUTCOME_COLUMNS)


def count_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored raw rows in each run's scope."""
    load_runs_df, raw_df = read_inputs(spark, data_dir, "load_runs", "raw_bars")
    return count_scope_rows(resolve_runs(load_runs_df), raw_df)


def check_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of the three bar tables has exactly the columns of the raw schema."""
    report_dfs = [
        audit_rows(
            _read_with_inferred_schema(spark, data_dir, table_name),
            get_raw_rules(ColumnSet),
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name in ("raw_bars", "published_bars", "vendor_bars")
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each instrument has at least one raw row."""
    raw_df, instruments_df = read_inputs(spark, data_dir, "raw_bars", "instruments")
    audit = Audit(get_raw_rules(RowCount), raw_df.schema)
    return audit.report(
        instruments_df.join(audit.tally(raw_df, ["symbol"]), "symbol", "left"), "symbol"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four not-null rules on the raw table, per symbol."""
    return audit_rows(
        read_input(spark, data_dir, "raw_bars"), get_raw_rules(NotNull), by=["symbol"]
    )


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lower bounds of close price and volume in the raw table, per symbol."""
    return audit_rows(
        read_input(spark, data_dir, "raw_bars"), get_raw_rules(Between), by=["symbol"]
    )


def check_compound_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that bar keys are unique within each run's vendor response."""
    return audit_rows(
        _read_delivery_keys(spark, data_dir), get_raw_rules(UniqueKey), by=["run_id"]
    )


def check_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the vendor's answer to each run holds only listed symbols."""
    responses_df = flag_listed_symbols_skewed(
        _read_delivery_keys(spark, data_dir), read_input(spark, data_dir, "instruments")
    )
    return audit_rows(responses_df, [SYMBOL_IN_SET], by=["run_id"])


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that would violate the raw table's constraints if the delivery log were written as is."""
    return constraint_violations(
        _read_deliveries_as_raw(spark, data_dir), RAW_SCHEMA, BAR_KEY
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each instrument has raw rows, and how many days each symbol lags."""
    return compute_coverage(*read_inputs(spark, data_dir, "raw_bars", "instruments"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and published row counts per symbol and month."""
    return reconcile(*read_inputs(spark, data_dir, "raw_bars", "published_bars"))


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the deliveries into accepted and quarantine tables, and return the quarantined rows."""
    output_dir = output_dir or new_scratch_path(spark, "screening")
    validated_df = materialize(
        validate_deliveries(*read_inputs(spark, data_dir, "vendor_bars", "instruments"))
    )
    is_valid = F.col("reason").isNull()
    overwrite_table(
        validated_df.filter(is_valid).drop("reason", "original"),
        f"{output_dir}/accepted",
    )
    quarantine_df = overwrite_table(
        validated_df.filter(~is_valid), f"{output_dir}/quarantine"
    )
    return quarantine_df.select(
        "delivery_id", "run_id", *BAR_KEY, "close_price", "volume", "reason"
    )


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bar keys duplicated within a vendor response, distinguishing exact duplicates from conflicting values."""
    return find_duplicate_keys(read_input(spark, data_dir, "vendor_bars"))


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered symbols that are not listed, with a suggested instrument for likely misspellings."""
    return find_unlisted_symbols(
        *read_inputs(spark, data_dir, "vendor_bars", "instruments")
    )


def payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the columns of raw rows and their stored payloads."""
    return find_payload_mismatches(read_input(spark, data_dir, "raw_bars"))


def ohlc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published bars with invalid OHLC prices or weekend dates, which the standard audit does not check."""
    return find_invalid_bars(read_input(spark, data_dir, "published_bars"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of unchanged published close prices, which indicate a stale feed or an untraded contract."""
    return find_stale_price_streaks(read_input(spark, data_dir, "published_bars"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local outliers in raw close prices, such as misplaced decimal points or wrong units."""
    return detect_spikes(read_input(spark, data_dir, "raw_bars"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure by source and month, to help choose rule thresholds."""
    return profile_measures(read_input(spark, data_dir, "raw_bars"))


def _read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with the schema of its files, since a declared schema would hide schema drift from the audit."""
    return spark.read.parquet(input_path(data_dir, table_name))


def _read_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        get_dated_deliveries(read_input(spark, data_dir, "vendor_bars"))
        .select("delivery_id", "run_id", *BAR_KEY)
        .distinct()
    )


def _read_deliveries_as_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_raw_rows(
        clean_deliveries(read_input(spark, data_dir, "vendor_bars")).distinct(),
        F.col("fetched_at"),
    )
