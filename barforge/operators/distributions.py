"""Exact descriptive statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.numbers import is_finite
from barforge.functions.rows import null_to_zero
from barforge.operators.skew import broadcast_if_small
from barforge.runtime import materialize_with_count

SKETCH_ACCURACY = 10_000


def describe(
    df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute counts, min, max, mean and exact median of ``value`` (a finite double or null) per non-null ``keys``.

    Spark's exact median collects all of a group's values in one task. To avoid that, a quantile sketch first bounds
    the median. Values outside the bounds are only counted, so a task sorts about ``6 / accuracy`` of a group's values.
    ``extra_aggs`` are computed in the same aggregation as the summary statistics.
    """
    keys = list(keys)
    value = F.col("value")
    margin = min(3 / accuracy, 0.5)
    summary, group_count = materialize_with_count(
        df.groupBy(*keys).agg(
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
                "bracket"
            ),
            *extra_aggs,
        )
    )
    lower_bound = F.col("bracket")[0]
    upper_bound = F.col("bracket")[1]
    infinity = float("inf")
    bucketed_value = (
        F.when(value < lower_bound, -infinity)
        .when(value > upper_bound, infinity)
        .otherwise(value)
    )
    group_window = Window.partitionBy(*keys)
    twice_rank = 2 * F.col("rank")
    total = F.col("total")
    median_low = F.min(F.when(twice_rank >= total, value))
    median_high = F.min(F.when(twice_rank > total, value))
    median = median_low / 2 + median_high / 2
    validated_median = F.when(is_finite(median), median).otherwise(
        F.raise_error("The sketch missed a median.")
    )
    medians = (
        df.filter(value.isNotNull())
        .groupBy(*keys, "value")
        .count()
        .join(broadcast_if_small(summary.select(*keys, "bracket"), group_count), keys)
        .groupBy(*keys, bucketed_value.alias("value"))
        .agg(F.sum("count").alias("count"), F.count("*").alias("distinct_count"))
        .withColumns(
            {
                "rank": F.sum("count").over(group_window.orderBy("value")),
                "total": F.sum("count").over(group_window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("distinct_count").alias("distinct_count"),
            validated_median.alias("median_value"),
        )
    )
    return (
        summary.drop("bracket")
        .join(medians, keys, "left")
        .withColumn("distinct_count", null_to_zero("distinct_count"))
    )
