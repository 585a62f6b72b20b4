"""Backfill historical date windows and report the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.changes import diff_bars
from barforge.operators.runs import RUN_ORDER, filter_manual_runs
from barforge.operators.scopes import resolve_window_masks, inside
from barforge.plans.load import LoadJob, get_published_windows
from barforge.plans.warehouse import Warehouse
from barforge.runtime import materialize
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS


def run_backfills(
    warehouse: Warehouse, load_runs: DataFrame, vendor_bars: DataFrame
) -> DataFrame:
    """Execute the manual runs and return each published bar they inserted, updated or deleted, with its run id."""
    before_df = warehouse.published.read()
    job = LoadJob(warehouse, filter_manual_runs(load_runs), vendor_bars)
    job.run()
    windows = get_published_windows(warehouse).join(job.runs, "run_id", "left_semi")
    masks = materialize(resolve_window_masks(windows, RUN_ORDER))
    # Only the covered months can have changed, and this filter is pushed down to the file scans.
    min_date, max_date = masks.agg(
        F.min("month").cast("string"), F.last_day(F.max("month")).cast("string")
    ).first()
    in_range = F.col("trade_date").between(
        F.lit(min_date).cast("date"), F.lit(max_date).cast("date")
    )
    after_df = warehouse.published.read()
    changes = diff_bars(
        before_df.filter(in_range),
        after_df.filter(in_range),
        MEASURE_COLUMNS,
        ("inserted", "deleted", "updated"),
    )
    return inside(changes, masks).select(
        *BAR_KEY,
        "change_type",
        F.col("old.close_price").alias("old_close"),
        F.col("new.close_price").alias("new_close"),
        "run_id",
    )
