"""Matching of vendor deliveries to the runs that requested them.

A *batch* is the set of deliveries for one run and symbol within the run's date window. A batch with a duplicate
trade date would violate the raw table's unique key, so it is rejected entirely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import null_to_zero
from barforge.operators.normalize import keyed_deliveries
from barforge.operators.skew import BROADCAST_ROWS
from barforge.runtime import materialize_with_count
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS

BATCH_KEY = ["run_id", "symbol"]


def prefilter_by_runs(vendor_bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter deliveries to ``runs`` before any shuffle, unless the run ID bitmap is too large to broadcast."""
    word_index = F.shiftright("run_id", 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("run_id").bitwiseAND(63).cast("int")
    )
    bitmap, word_count = materialize_with_count(
        runs.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    if word_count > BROADCAST_ROWS:
        return vendor_bars
    in_bitmap = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return vendor_bars.join(F.broadcast(bitmap), in_bitmap, "left_semi")


def build_batch_bars(
    windows: DataFrame, vendor_bars: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return one row per batch and trade date, with the run's ``triggered_at`` and a ``repeated`` flag.

    A single aggregation drops exact duplicates and flags repeated dates, reducing each batch to one row per date
    before the join. The aggregation and join share one shuffle on the batch key, into ``num_partitions`` if given.
    """
    deliveries = keyed_deliveries(vendor_bars).drop("fetched_at")
    partitioned = (
        deliveries.repartition(num_partitions, *BATCH_KEY)
        if num_partitions
        else deliveries.repartition(*BATCH_KEY)
    )
    daily_bars = partitioned.groupBy("run_id", *BAR_KEY).agg(
        (F.min("delivery_id") < F.max("delivery_id")).alias("repeated"),
        *[F.min(measure).alias(measure) for measure in MEASURE_COLUMNS],
    )
    return (
        daily_bars.join(windows.hint("merge"), BATCH_KEY)
        .filter(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
        .select("run_id", "triggered_at", *BAR_KEY, *MEASURE_COLUMNS, "repeated")
    )


def summarize_batches(windows: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the batch's ``loaded_rows`` and ``refused`` flag to every window, including those with no deliveries."""
    is_rejected = F.bool_or("repeated")
    batch_stats = bars.groupBy(*BATCH_KEY).agg(
        F.when(~is_rejected, F.count("*")).alias("loaded_rows"),
        is_rejected.alias("refused"),
    )
    return windows.join(batch_stats.hint("merge"), BATCH_KEY, "left").withColumns(
        {
            "loaded_rows": null_to_zero("loaded_rows"),
            "refused": F.coalesce("refused", F.lit(False)),
        }
    )
