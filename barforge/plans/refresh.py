"""Build, refresh and test a warehouse's models."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.models.assertions import check_models
from barforge.models.layers import snapshot, staging
from barforge.models.views import build_metrics_view_sql, build_staging_view_sql
from barforge.operators.changes import diff_bars
from barforge.operators.reach import (
    count_monthly_bars,
    find_affected_months,
    recompute_affected_rows,
)
from barforge.operators.scopes import Scope
from barforge.plans.warehouse import Warehouse
from barforge.quality.audit import Verdict, summarize_report
from barforge.runtime import materialize, side_by_side
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS
from barforge.sources.catalog import create_namespace, create_view, register_table
from barforge.sources.tables import StoredTable, get_partition_month

log = logging.getLogger(__name__)


class Refresh(StrEnum):
    """Snapshot refresh strategy. Only ``FORCED`` rebuilds the snapshot when nothing new has been published."""

    FULL = "full"
    INCREMENTAL = "incremental"
    FORCED = "forced"


@dataclass(frozen=True)
class ModelViews:
    """The catalog names of the published table and the two views over it."""

    published: str
    staging: str
    metrics: str


def ensure_catalog_name(warehouse: Warehouse, layer: str, relation: str) -> str:
    """Return a relation's qualified name, creating the layer's namespace if it does not exist."""
    namespace = warehouse.namespace(layer)
    create_namespace(
        warehouse.spark, namespace, f"{warehouse.location}/namespaces/{layer}"
    )
    return f"{namespace}.{relation}"


def expose_views(warehouse: Warehouse) -> ModelViews:
    """Register the published table and the staging and metrics views in the catalog. All three reflect later writes."""
    views = ModelViews(
        published=register_table(
            ensure_catalog_name(warehouse, "published", "bars"), warehouse.published
        ),
        staging=ensure_catalog_name(warehouse, "staging", "bars"),
        metrics=ensure_catalog_name(warehouse, "intermediate", "volatility_metrics"),
    )
    create_view(warehouse.spark, views.staging, build_staging_view_sql(views.published))
    create_view(warehouse.spark, views.metrics, build_metrics_view_sql(views.staging))
    return views


def build_models(
    warehouse: Warehouse, refresh: Refresh = Refresh.FULL
) -> dict[str, str]:
    """Register both views, refresh the snapshot and return the three models' catalog names."""
    views, snapshot_name = side_by_side(
        warehouse.spark,
        partial(expose_views, warehouse),
        partial(_refresh_snapshot, warehouse, refresh),
    )
    return {
        "staging": views.staging,
        "metrics": views.metrics,
        "snapshot": snapshot_name,
    }


def run_model_tests(
    warehouse: Warehouse, models: Mapping[str, str], run_name: str
) -> Verdict:
    """Test the models returned by ``build_models`` and store the report under ``run_name``."""
    report = materialize(
        check_models(
            {model: warehouse.spark.table(name) for model, name in models.items()}
        )
    )
    warehouse.model_tests.upsert(report.withColumn("run_name", F.lit(run_name)))
    return summarize_report(
        f"Model tests {run_name!r}",
        report,
        F.concat_ws(".", "model", "test_name", "target"),
    )


def update_snapshot(warehouse: Warehouse, scope: Scope) -> None:
    """Update the snapshot incrementally, assuming everything published since its last build is within ``scope``."""
    _update_snapshot(warehouse, scope.days(warehouse.spark), scope.contains())


def update_monthly_counts(warehouse: Warehouse) -> None:
    """Recount the published bars for the months written since the counts were last updated."""
    published = warehouse.published
    monthly_counts = warehouse.census
    latest_version = published.current().number
    source_version = monthly_counts.current().built_from
    if not source_version:
        monthly_counts.overwrite(
            count_monthly_bars(published.read()), built_from=latest_version
        )
    elif source_version != latest_version:
        months = _get_months_written_since(published, source_version)
        monthly_counts.rewrite(
            months,
            lambda _existing: count_monthly_bars(published.read(touched=months)),
            built_from=latest_version,
        )


def update_model_incrementally(
    table: StoredTable,
    model_fn: Callable[[DataFrame], DataFrame],
    bars_table: StoredTable,
    monthly_counts: DataFrame,
    changed: DataFrame,
    source_version: int | None = None,
) -> None:
    """Recompute a stored rolling-window model for only the ``changed`` keys and the rows that depend on them."""
    changed = materialize(changed.select(*BAR_KEY).distinct())
    months = materialize(find_affected_months(monthly_counts, changed))
    recomputed_rows = materialize(
        recompute_affected_rows(
            model_fn, bars_table.read(touched=months), months, changed
        )
    )
    stale_keys = changed.unionByName(recomputed_rows.select(*BAR_KEY))
    table.rewrite(
        stale_keys,
        lambda existing: existing.join(
            stale_keys, list(BAR_KEY), "left_anti"
        ).unionByName(recomputed_rows),
        source_version,
    )


def _update_snapshot(
    warehouse: Warehouse, partition_keys: DataFrame, row_filter: Column
) -> None:
    published = warehouse.published
    before = warehouse.snapshot.read(touched=partition_keys).filter(row_filter)
    after = staging(published.read(touched=partition_keys)).filter(row_filter)
    changed = diff_bars(
        before, after, (*MEASURE_COLUMNS, "data_source", "published_at")
    )
    update_monthly_counts(warehouse)
    update_model_incrementally(
        warehouse.snapshot,
        snapshot,
        published,
        warehouse.census.read(),
        changed,
        published.current().number,
    )


def _get_months_written_since(table: StoredTable, version: int) -> DataFrame:
    """Return one row per month modified after ``version``, with a null symbol to select the entire month."""
    months = sorted(
        {get_partition_month(name) for name in table.partitions_written_since(version)}
    )
    month_starts = F.explode(F.lit(months).cast("array<date>")).alias("trade_date")
    return table.spark.range(1, numPartitions=1).select(
        F.lit(None).cast("string").alias("symbol"), month_starts
    )


def _refresh_snapshot(warehouse: Warehouse, refresh: Refresh) -> str:
    published = warehouse.published
    latest_version = published.current().number
    source_version = warehouse.snapshot.current().built_from
    if source_version == latest_version and refresh is not Refresh.FORCED:
        log.info("Nothing was published since the snapshot was built; keeping it.")
    elif source_version and refresh is Refresh.INCREMENTAL:
        _update_snapshot(
            warehouse, _get_months_written_since(published, source_version), F.lit(True)
        )
    else:
        warehouse.snapshot.overwrite(
            snapshot(published.read()), built_from=latest_version
        )
        if refresh is Refresh.INCREMENTAL:
            update_monthly_counts(warehouse)
    return register_table(
        ensure_catalog_name(warehouse, "marts", "daily_snapshot"), warehouse.snapshot
    )
