"""Bar version history (SCD Type 2) and point-in-time lookups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import utc_date
from barforge.functions.rows import alias_columns, explode_records
from barforge.operators.normalize import (
    ARRIVAL_ORDER,
    keyed_deliveries,
    get_priced_deliveries,
)
from barforge.operators.skew import broadcast_if_small, assign_range_slices
from barforge.runtime import materialize, materialize_with_count
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS

HOT_KEY_THRESHOLD = 200_000

_VERSION_COLUMNS = (
    *BAR_KEY,
    "version_no",
    "measures",
    "valid_from",
    "valid_to",
    "deliveries",
)


def build_bar_versions(
    vendor_bars: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Collapse each bar's consecutive deliveries with equal measures into versions with validity intervals.

    A bar with more than ``hot_key_threshold`` deliveries is a hot key. To avoid sorting it in a single task,
    versions are built per range slice and then merged.
    """
    deliveries = keyed_deliveries(vendor_bars).select(
        *BAR_KEY, *ARRIVAL_ORDER, *MEASURE_COLUMNS
    )
    key_counts = deliveries.groupBy(*BAR_KEY).count()
    hot_keys, hot_key_count = materialize_with_count(
        key_counts.filter(F.col("count") > hot_key_threshold).select(*BAR_KEY)
    )
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)

    unskewed_deliveries = (
        deliveries.join(hot_keys, list(BAR_KEY), "left_anti")
        if hot_key_count
        else deliveries
    )
    versions = _build_group_versions(
        unskewed_deliveries.repartition(*BAR_KEY).distinct(), BAR_KEY
    )
    if hot_key_count:
        sliced_df = assign_range_slices(
            deliveries.join(hot_keys, list(BAR_KEY), "left_semi").distinct(),
            BAR_KEY,
            ARRIVAL_ORDER,
        )
        versions = versions.unionByName(
            _merge_slice_versions(
                materialize(_build_group_versions(sliced_df, (*BAR_KEY, "slice")))
            )
        )
    return versions.select(
        *BAR_KEY, "version_no", "measures.*", "valid_from", "valid_to", "deliveries"
    )


def _build_group_versions(
    deliveries: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_keys)
    arrival_window = group_window.orderBy(*ARRIVAL_ORDER)
    return (
        deliveries.withColumn("measures", F.struct(*MEASURE_COLUMNS))
        .withColumns(
            {
                "place": F.row_number().over(arrival_window),
                "total": F.count("*").over(group_window),
                "unchanged": F.col("measures").eqNullSafe(
                    F.lag("measures").over(arrival_window)
                ),
            }
        )
        .filter(~F.col("unchanged"))
        .select(
            *group_keys,
            F.row_number().over(arrival_window).alias("version_no"),
            "measures",
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(arrival_window).alias("valid_to"),
            (
                F.coalesce(F.lead("place").over(arrival_window), F.col("total") + 1)
                - F.col("place")
            ).alias("deliveries"),
        )
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Merge per-slice versions. Only the first and last version of a slice can span a slice boundary."""
    versions = versions.withColumnRenamed("version_no", "local_no")
    local_no = F.col("local_no")
    is_boundary = (local_no == 1) | F.col("valid_to").isNull()
    version_window = Window.partitionBy(*BAR_KEY).orderBy("slice", "local_no")
    is_changed = ~F.col("measures").eqNullSafe(F.lag("measures").over(version_window))
    boundary_versions = (
        versions.filter(is_boundary)
        .withColumns(
            {
                "new_versions": F.when(local_no == 1, is_changed.cast("int")).otherwise(
                    local_no - 1
                ),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(version_window)
                ),
            }
        )
        .withColumn(
            "version_no", F.sum("new_versions").over(version_window).cast("int")
        )
    )
    merged_versions = boundary_versions.groupBy(*BAR_KEY, "version_no", "measures").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "slice").alias("valid_to"),
        F.sum("deliveries").alias("deliveries"),
    )
    slice_starts = boundary_versions.filter(local_no == 1).select(
        *BAR_KEY, "slice", "version_no"
    )
    interior_versions = (
        versions.filter(~is_boundary)
        .join(slice_starts, [*BAR_KEY, "slice"])
        .withColumn("version_no", F.col("version_no") + local_no - 1)
    )
    return merged_versions.unionByName(interior_versions.select(*_VERSION_COLUMNS))


def get_closes_as_of(
    published: DataFrame, vendor_bars: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return each bar's latest close known before 00:00 UTC on each ``as_of`` date in ``cutoffs``.

    Published rows have a null delivery id, so a delivery with the same timestamp takes precedence.
    """
    published_closes = published.select(
        *BAR_KEY, "close_price", F.col("published_at").alias("known_at")
    )
    delivered_closes = get_priced_deliveries(vendor_bars).select(
        *BAR_KEY, "close_price", F.col("fetched_at").alias("known_at"), "delivery_id"
    )
    version = F.struct("known_at", "delivery_id", "close_price")
    latest_versions = {
        f"latest_{index}": F.max(F.when(utc_date(F.col("known_at")) < cutoff, version))
        for index, cutoff in enumerate(cutoffs)
    }
    return (
        published_closes.unionByName(delivered_closes, allowMissingColumns=True)
        .filter(utc_date(F.col("known_at")) < max(cutoffs))
        .groupBy(*BAR_KEY)
        .agg(*alias_columns(latest_versions))
        .select(
            *BAR_KEY,
            explode_records(
                {"as_of": cutoff, "known": F.col(name)}
                for cutoff, name in zip(cutoffs, latest_versions)
            ),
        )
        .filter(F.col("known").isNotNull())
        .select("as_of", *BAR_KEY, "known.close_price")
    )
