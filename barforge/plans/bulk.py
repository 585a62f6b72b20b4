"""Bulk load prepared record batches, bypassing the audit but still enforcing table constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.admission import (
    BATCH_HEADER_COLUMNS,
    BATCH_ORDER,
    validate_batches,
)
from barforge.operators.normalize import to_published_rows
from barforge.operators.scopes import resolve_window_masks, inside
from barforge.plans.replace import replace_masked_rows
from barforge.plans.warehouse import Warehouse
from barforge.runtime import materialize
from barforge.schemas import RAW_SCHEMA
from barforge.sources.record_batches import parse_records


def bulk_load(
    warehouse: Warehouse,
    batches: DataFrame,
    raw_only: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Load record batches in submission order, each in full or not at all, and publish their windows.

    Returns one row per batch with its status and inserted rows, which is also written to the batch log.
    ``raw_only`` skips publishing; ``dry_run`` leaves the warehouse unchanged. The log tracks each batch's
    completed writes, so resubmitting a batch runs only its remaining steps and never replays it over newer bars.
    """
    is_out_of_window = ~F.col("trade_date").between(
        F.col("start_date"), F.col("end_date")
    )
    records = parse_records(batches, keep=("start_date", "end_date", "submitted_at"))
    records = materialize(
        records.withColumn("is_stray", is_out_of_window).drop("start_date", "end_date")
    )
    existing_bars = warehouse.raw.read(touched=records.filter("is_stray"))
    report = materialize(
        validate_batches(
            batches, records, existing_bars, decided=warehouse.batch_log.read()
        )
    )
    if dry_run:
        return report
    progress = warehouse.batch_log.read(touched=report).select(
        "batch_id", "is_loaded", "is_published"
    )
    log_entries = materialize(report.join(progress, "batch_id", "left").fillna(False))
    # Persist the validation results first, since they cannot be recomputed once the raw table has changed.
    warehouse.batch_log.upsert(log_entries)

    is_accepted = F.col("status") == "accepted"
    steps = (
        {"is_loaded": _load}
        if raw_only
        else {"is_loaded": _load, "is_published": _publish}
    )
    for flag_column, write_fn in steps.items():
        write_fn(
            warehouse,
            records,
            log_entries.filter(is_accepted & ~F.col(flag_column)).select(
                *BATCH_HEADER_COLUMNS
            ),
        )
        log_entries = log_entries.withColumn(flag_column, is_accepted)
        warehouse.batch_log.upsert(log_entries)
    return report


def _load(warehouse: Warehouse, records: DataFrame, windows: DataFrame) -> None:
    out_of_window_days = (
        records.filter("is_stray")
        .join(windows, "batch_id", "left_semi")
        .withColumns(
            {"start_date": F.col("trade_date"), "end_date": F.col("trade_date")}
        )
        .select(*BATCH_HEADER_COLUMNS)
    )
    masks, rows = _resolve_overlapping_batches(
        records, windows.unionByName(out_of_window_days)
    )
    replace_masked_rows(
        warehouse.raw,
        masks,
        rows.withColumnRenamed("submitted_at", "ingested_at").select(*RAW_SCHEMA.names),
    )


def _publish(warehouse: Warehouse, records: DataFrame, windows: DataFrame) -> None:
    """Publish each batch's own records, since these are exactly what its raw window holds right after the load."""
    masks, rows = _resolve_overlapping_batches(records, windows)
    replace_masked_rows(
        warehouse.published, masks, to_published_rows(rows, F.col("submitted_at"))
    )


def _resolve_overlapping_batches(
    records: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the windows' masks and, for each day, the records of the latest batch that covers it."""
    masks = materialize(resolve_window_masks(windows, BATCH_ORDER).drop("submitted_at"))
    return masks, inside(records, masks, also_on=["batch_id"])
