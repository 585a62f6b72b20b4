"""Skew-resistant joins and window operations for groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.runtime import materialize, materialize_with_metrics

BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``. The threshold assumes narrow rows."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Left join with salting, so that no key (including null) sends a task much more than its share of ``df``.

    The rows of a hot key are salted by a hash of ``salt_source``, and its ``lookup_df`` rows are replicated for
    each salt. There are always fewer hot keys than shuffle partitions, which bounds the size of the broadcast.
    """
    key_counts, (total_rows,) = materialize_with_metrics(
        df.groupBy(F.col(key).alias("hot_key")).count(), F.sum("count")
    )
    rows_per_partition = (total_rows or 1) / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = key_counts.select(
        "hot_key", F.ceil(F.col("count") / rows_per_partition).alias("salts")
    ).filter("salts > 1")
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )
        return joined_df.withColumn("salt", salt).drop("hot_key", "salts")

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        add_salt(df, F.pmod(F.xxhash64(salt_source), num_salts))
        .join(replicated_df, [key, "salt"], "left")
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a whole group to one task. Rows with a null key get nulls.

    The aggregates are materialized first because Spark does not split a skewed join fed directly by an aggregation.
    """
    return df.join(materialize(df.groupBy(*keys).agg(*aggregates)), list(keys), "left")


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``slice``, a range partition id that splits each group into task-sized chunks and increases with ``order``.

    Range boundaries are sampled, so the result is materialized to keep them consistent for all consumers.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn("slice", F.spark_partition_id())
    )


def assign_bounded_tiles(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    size: Column | int,
) -> DataFrame:
    """Add ``tile``, an id that splits each group into chunks of at most ``size`` rows and increases with ``order``.

    As with slices, the boundaries depend on sampling, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(
        sorted_df.withColumn(
            "tile", F.call_function("div", F.monotonically_increasing_id(), F.lit(size))
        )
    )


def with_preceding_max(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the maximum of each of ``values`` over the preceding rows in the group.

    Each slice is scanned independently, then combined with the maximum of the preceding slices, taken from a
    summary with one row per slice.
    """
    slice_keys = [*keys, "slice"]
    preceding_rows = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = F.struct(
        *[F.max(name).over(preceding_slices).alias(name) for name in values]
    )
    slice_summary = (
        sliced_df.groupBy(*slice_keys)
        .agg(*[F.max(value).alias(name) for name, value in values.items()])
        .select(*slice_keys, preceding_maxima.alias("inherited"))
    )
    maxima = {
        name: F.greatest(F.max(value).over(preceding_rows), F.col("inherited")[name])
        for name, value in values.items()
    }
    return (
        sliced_df.join(slice_summary, slice_keys).withColumns(maxima).drop("inherited")
    )


def with_running_count(
    sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Add the inclusive running count (``so_far``) and group total (``in_all``) of rows matching ``condition``."""
    slice_keys = [*keys, "slice"]
    group_window = Window.partitionBy(*keys)
    slice_offset = F.sum("own").over(group_window.orderBy("slice")) - F.col("own")
    slice_summary = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.count_if(condition).alias("own"))
        .select(
            *slice_keys,
            slice_offset.alias("so_far"),
            F.sum("own").over(group_window).alias("in_all"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.join(slice_summary, slice_keys).withColumn(
        "so_far", F.col("so_far") + F.count_if(condition).over(cumulative_window)
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``place``, a 1-based row number over the whole table. ``order`` must have no ties."""
    sliced_df = assign_range_slices(df, (), order)
    # Only one count per shuffle partition is collected to the driver.
    slice_counts = dict(sliced_df.groupBy("slice").count().collect())
    slice_offsets = list(
        accumulate(
            (
                slice_counts.get(slice_id, 0)
                for slice_id in range(max(slice_counts, default=0))
            ),
            initial=0,
        )
    )
    local_row_number = F.row_number().over(Window.partitionBy("slice").orderBy(*order))
    return sliced_df.withColumn(
        "place", F.get(F.lit(slice_offsets), "slice").cast("bigint") + local_row_number
    ).drop("slice")
