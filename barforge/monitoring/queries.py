"""Named queries over the scheduler event log and the vendor feed."""

from pyspark.sql import DataFrame, SparkSession

from barforge.monitoring.alerts import get_alert_outbox, build_failed_task_alerts
from barforge.monitoring.feed import (
    get_top_symbols,
    estimate_distinct_bars,
    compute_delivery_lateness,
)
from barforge.monitoring.lineage import (
    compute_downstream_impact,
    compute_rebuild_order,
    build_version_lineage,
)
from barforge.runtime import new_scratch_path
from barforge.sources.inputs import read_input
from barforge.sources.tables import overwrite_table


def failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert one alert per run with a task that failed after its retry, and return the outbox contents."""
    outbox = get_alert_outbox(spark, output_dir or new_scratch_path(spark, "outbox"))
    outbox.insert_new(
        build_failed_task_alerts(read_input(spark, data_dir, "task_events"))
    )
    return outbox.read()


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream datasets affected by a broken or changed feed, with their distance in hops."""
    return compute_downstream_impact(read_input(spark, data_dir, "task_events"))


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's topological rebuild level, flagging those blocked by a dependency cycle."""
    return compute_rebuild_order(read_input(spark, data_dir, "task_events"))


def backfill_dataset_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the lineage table: each dataset version with its producing task and input versions."""
    lineage = build_version_lineage(read_input(spark, data_dir, "task_events"))
    return overwrite_table(lineage, output_dir or new_scratch_path(spark, "lineage"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily age statistics for delivered bars and the number of new bars."""
    return compute_delivery_lateness(read_input(spark, data_dir, "vendor_bars"))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct bar counts, which show how much of the feed is refetched."""
    return estimate_distinct_bars(read_input(spark, data_dir, "vendor_bars"))


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 symbols in the feed by row count."""
    return get_top_symbols(read_input(spark, data_dir, "vendor_bars"))
