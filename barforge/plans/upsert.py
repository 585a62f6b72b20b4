"""Upsert the latest delivered version of each bar into the raw table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.normalize import (
    to_raw_rows,
    keyed_deliveries,
    get_latest_per_bar,
)
from barforge.plans.warehouse import Warehouse
from barforge.runtime import materialize_with_metrics
from barforge.schemas import BAR_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    untouched: int


def merge_deliveries(warehouse: Warehouse, vendor_bars: DataFrame) -> MergeCounts:
    """Insert new bars and update those ingested before their latest delivery was fetched. Never deletes rows."""
    deliveries = keyed_deliveries(vendor_bars).drop("run_id")
    existing_bars = warehouse.raw.read(touched=deliveries).select(
        *BAR_KEY, F.col("ingested_at").alias("stored_at")
    )
    is_new = F.col("stored_at").isNull()
    latest_bars = get_latest_per_bar(deliveries).join(
        existing_bars, list(BAR_KEY), "left"
    )
    changes, (inserted, updated) = materialize_with_metrics(
        latest_bars.filter(is_new | (F.col("fetched_at") > F.col("stored_at"))),
        F.count_if(is_new),
        F.count_if(~is_new),
    )
    counts = MergeCounts(
        inserted, updated, untouched=warehouse.raw.read().count() - updated
    )
    warehouse.raw.upsert(to_raw_rows(changes, F.col("fetched_at")))
    log.info("Merged deliveries into the raw table: %s", counts)
    return counts
