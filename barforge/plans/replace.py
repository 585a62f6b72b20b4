"""Selectively overwrite the raw and published tables without auditing. See ``plans.load`` for audited loads.

Unlike an upsert, a replacement deletes existing bars in the target range that are missing from the new rows. Only
partitions with deleted or inserted bars are rewritten, regardless of the size of the range.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.normalize import (
    to_published_rows,
    get_load_timestamp,
    with_load_defaults,
)
from barforge.operators.runs import resolve_runs, build_run_windows
from barforge.operators.scopes import (
    Scope,
    resolve_window_masks,
    inside,
    month_pieces,
    get_mask_partitions,
    intersect_masks_with_bars,
    filter_outside_masks,
)
from barforge.plans.warehouse import Warehouse
from barforge.quality.run_audits import count_scope_rows
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY, RAW_SCHEMA
from barforge.sources.tables import StoredTable

log = logging.getLogger(__name__)


def replace_masked_rows(table: StoredTable, masks: DataFrame, rows: DataFrame) -> None:
    """Replace the existing bars covered by ``masks`` with ``rows``."""
    delete_masks = intersect_masks_with_bars(
        table.read(touched=get_mask_partitions(masks)), masks
    )
    partition_keys = get_mask_partitions(delete_masks).unionByName(
        rows.select(*BAR_KEY)
    )
    table.rewrite(
        partition_keys,
        lambda existing: filter_outside_masks(existing, delete_masks),
        added=rows,
    )


def replace_scope(table: StoredTable, scope: Scope, rows: DataFrame) -> None:
    """Replace the existing bars in ``scope`` with ``rows``."""
    delete_keys = (
        table.read(touched=scope.days(table.spark))
        .filter(scope.contains())
        .select(*BAR_KEY)
    )
    table.rewrite(
        delete_keys.unionByName(rows.select(*BAR_KEY)),
        lambda existing: existing.filter(~scope.contains()).unionByName(rows),
    )


def load_windows(
    warehouse: Warehouse,
    windows: DataFrame,
    records: DataFrame,
    clock: datetime | None = None,
) -> None:
    """Replace the raw bars in ``windows`` with ``records``. Records outside the windows must not duplicate a key."""
    replace_masked_rows(
        warehouse.raw,
        materialize(month_pieces(windows)),
        _prepare_raw_rows(records, clock),
    )


def clear_windows(warehouse: Warehouse, windows: DataFrame) -> None:
    """Delete the raw bars in ``windows``. Equivalent to a load with no records."""
    replace_masked_rows(warehouse.raw, month_pieces(windows), warehouse.raw.empty())


def load_scope(
    warehouse: Warehouse,
    scope: Scope,
    records: DataFrame,
    clock: datetime | None = None,
) -> int:
    """Replace the raw bars in ``scope`` with ``records``, which may be empty, and return the inserted row count."""
    if not scope.symbols:
        raise ValueError(
            "A load must name its symbols, or an empty batch would erase all of them."
        )
    rows = materialize(_prepare_raw_rows(records, clock))
    replace_scope(warehouse.raw, scope, rows)
    return rows.count()


def publish_scope(
    warehouse: Warehouse, scope: Scope, clock: datetime | None = None
) -> int:
    """Replace ``scope`` in the published table with the corresponding raw rows and return their count."""
    days = scope.days(warehouse.spark)
    rows = to_published_rows(
        warehouse.raw.read(touched=days).filter(scope.contains()),
        get_load_timestamp(clock),
    )
    replace_scope(warehouse.published, scope, rows)
    published_count = rows.count()
    log.info(
        "Published %d raw rows from %s to %s.",
        published_count,
        scope.start_date,
        scope.end_date,
    )
    return published_count


def publish_windows(warehouse: Warehouse, windows: DataFrame) -> None:
    """Publish the raw rows in ``windows``, each with the latest ``published_at`` of the windows that cover it."""
    masks = materialize(resolve_window_masks(windows, ["published_at"]))
    raw_bars = warehouse.raw.read(touched=get_mask_partitions(masks))
    replace_masked_rows(
        warehouse.published,
        masks,
        to_published_rows(inside(raw_bars, masks), F.col("published_at")),
    )


def publish_runs(warehouse: Warehouse, load_runs: DataFrame) -> None:
    """Publish each valid run's scope from the current raw table and record its row count in the publish log."""
    runs = resolve_runs(load_runs)
    publish_windows(
        warehouse,
        build_run_windows(runs).withColumnRenamed("triggered_at", "published_at"),
    )
    warehouse.publish_log.upsert(
        materialize(count_scope_rows(runs, warehouse.raw.read()))
    )


def _prepare_raw_rows(records: DataFrame, clock: datetime | None) -> DataFrame:
    return (
        with_load_defaults(records)
        .withColumn("ingested_at", get_load_timestamp(clock))
        .select(*RAW_SCHEMA.names)
    )
