"""Named queries that run a job against a new scratch warehouse and return its output.

The warehouse is seeded from the raw and published bars in the data directory, which is never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.defaults import (
    VALIDATION_SUITE,
    LOAD_TIMESTAMP,
    REPUBLISH_SCOPE,
    SECOND_REVIEW_TIMESTAMP,
)
from barforge.operators.normalize import (
    keyed_deliveries,
    get_load_timestamp,
    get_latest_per_bar,
    with_provenance,
)
from barforge.operators.reach import spans
from barforge.operators.runs import resolve_runs, build_run_windows
from barforge.operators.scopes import Scope, get_full_scope
from barforge.plans.acceptance import promote_products
from barforge.plans.backfill import run_backfills
from barforge.plans.bulk import bulk_load
from barforge.plans.daily import load_audit_rules, run_daily
from barforge.plans.files import load_files
from barforge.plans.load import LoadJob
from barforge.plans.refresh import build_models, expose_views
from barforge.plans.replace import (
    clear_windows,
    load_windows,
    publish_runs,
    publish_scope,
    publish_windows,
)
from barforge.plans.upsert import merge_deliveries
from barforge.plans.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    generate_warehouse_name,
)
from barforge.quality.coverage import compute_control_totals
from barforge.runtime import new_scratch_path
from barforge.sources.inputs import read_input, read_inputs


def daily_market_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled job on the vendor deliveries and return the rebuilt daily snapshot."""
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    return run_daily(
        spark, data_dir, output_dir, generate_warehouse_name()
    ).snapshot.read()


def emit_run_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled job and return its lineage events."""
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    return run_daily(
        spark, data_dir, output_dir, generate_warehouse_name()
    ).run_events.read()


def write_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and audit every run, publish those that pass, and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    LoadJob(warehouse, *_read_load_inputs(spark, data_dir)).run()
    return warehouse.published.read()


def gate_with_stored_suite(
    spark: SparkSession, data_dir: str, suite: str = VALIDATION_SUITE
) -> DataFrame:
    """Load every run, audit it against a stored user-defined rule suite, and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    LoadJob(
        warehouse,
        *_read_load_inputs(spark, data_dir),
        load_audit_rules(spark, data_dir, suite, suite_only=True),
    ).run()
    return warehouse.published.read()


def publish_vendor_files(
    spark: SparkSession, data_dir: str, scope: Scope | None = None
) -> DataFrame:
    """Load and audit each vendor file independently, and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_files(warehouse, read_input(spark, data_dir, "vendor_files"), scope)
    return warehouse.published.read()


def load_raw_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the write stage, replacing each requested window with its deliveries, and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    LoadJob(warehouse, *_read_load_inputs(spark, data_dir)).write()
    return warehouse.raw.read()


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, stop_at: datetime = SECOND_REVIEW_TIMESTAMP
) -> DataFrame:
    """Simulate an interruption after the raw write and return published control totals before and after resuming."""
    load_runs, vendor_bars = _read_load_inputs(spark, data_dir)
    stopped_warehouse = create_scratch_warehouse(spark, data_dir)
    LoadJob(
        stopped_warehouse,
        load_runs.filter(F.col("triggered_at") < stop_at),
        vendor_bars,
    ).run()
    LoadJob(stopped_warehouse, load_runs, vendor_bars).write()
    stopped_totals = _compute_phase_totals("stopped", stopped_warehouse)

    resumed_warehouse = Warehouse(spark, stopped_warehouse.location)
    LoadJob(resumed_warehouse, *_read_load_inputs(spark, data_dir)).run()
    return stopped_totals.unionByName(
        _compute_phase_totals("resumed", resumed_warehouse)
    )


def backfill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published bar that the manual runs insert, update or delete."""
    return run_backfills(
        create_scratch_warehouse(spark, data_dir), *_read_load_inputs(spark, data_dir)
    )


def publish_symbol_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the publish stage, copying each run's scope from raw, and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    publish_runs(warehouse, read_input(spark, data_dir, "load_runs"))
    return warehouse.published.read()


def publish_date_range(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPUBLISH_SCOPE,
    clock: datetime = LOAD_TIMESTAMP,
) -> DataFrame:
    """Republish a date range from raw for every symbol and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    publish_scope(warehouse, scope, clock)
    return warehouse.published.read()


def publish_symbols(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Republish the full raw history of every symbol in ``instruments`` and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    symbol_windows = spans(warehouse.raw.read()).join(
        read_input(spark, data_dir, "instruments"), "symbol", "left_semi"
    )
    publish_windows(
        warehouse, symbol_windows.withColumn("published_at", get_load_timestamp(clock))
    )
    return warehouse.published.read()


def publish_all_symbols(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Republish the raw table's full date range for all symbols and return the published table."""
    return _build_published_warehouse(spark, data_dir, clock).published.read()


def refresh_models(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Publish the entire raw table, rebuild the models and return the snapshot."""
    warehouse = _build_published_warehouse(spark, data_dir, clock)
    build_models(warehouse)
    return warehouse.snapshot.read()


def bulk_load_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish the prepared record batches without an audit, and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    bulk_load(warehouse, read_input(spark, data_dir, "record_batches"))
    return warehouse.published.read()


def promote_full_history(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Audit and publish each product's full raw history, and reconcile the resulting counts."""
    return promote_products(
        create_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "instruments"),
        clock,
    )


def upsert_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of every bar and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    merge_deliveries(warehouse, read_input(spark, data_dir, "vendor_bars"))
    return warehouse.raw.read()


def replace_raw_window(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Replace each symbol's full delivered date range with its latest deliveries and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    deliveries = keyed_deliveries(read_input(spark, data_dir, "vendor_bars"))
    load_windows(
        warehouse,
        spans(deliveries),
        with_provenance(get_latest_per_bar(deliveries)),
        clock,
    )
    return warehouse.raw.read()


def clear_raw_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the bars in every requested window and return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    clear_windows(
        warehouse,
        build_run_windows(resolve_runs(read_input(spark, data_dir, "load_runs"))),
    )
    return warehouse.raw.read()


def create_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the partitioned raw table from existing bars, enforcing its constraints, and return its rows."""
    table = create_scratch_warehouse(spark, data_dir).raw
    table.create()
    return table.read()


def create_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the partitioned published table from existing bars, enforcing its constraints, and return its rows."""
    table = create_scratch_warehouse(spark, data_dir).published
    table.create()
    return table.read()


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published table by its catalog name."""
    return spark.table(
        expose_views(create_scratch_warehouse(spark, data_dir)).published
    ).drop("trade_month")


def _read_load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "load_runs", "vendor_bars")


def _compute_phase_totals(phase: str, warehouse: Warehouse) -> DataFrame:
    return compute_control_totals(warehouse.published.read()).select(
        F.lit(phase).alias("phase"), "*"
    )


def _build_published_warehouse(
    spark: SparkSession, data_dir: str, clock: datetime
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    if scope := get_full_scope(warehouse.raw.read()):
        publish_scope(warehouse, scope, clock)
    return warehouse
