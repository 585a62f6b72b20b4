"""Rolling means and variances over multiple window lengths.

Spark recomputes a sliding window aggregate for every row, so a 200-row window costs 200 steps per row. When a
length is a multiple of a shorter one, its moments are instead pooled from lagged moments of the shorter window.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import alias_columns, null_to_zero
from barforge.operators.series import date_ordered_window, trailing


def get_moments_column(length: int) -> Column:
    """Return the struct of ``count``, ``mean`` and population ``variance`` added by ``with_rolling_moments``."""
    return F.col(f"moments_{length}")


def with_rolling_moments(
    bars: DataFrame, value: Column, lengths: Iterable[int]
) -> DataFrame:
    """Add rolling moments of ``value`` per window length, ignoring nulls. Constant values have exactly 0 variance."""
    computed_lengths = []
    for length in sorted(lengths):
        base_length = max(
            (shorter for shorter in computed_lengths if length % shorter == 0),
            default=None,
        )
        bars = (
            _with_pooled_moments(bars, length, base_length)
            if base_length
            else bars.withColumn(
                f"moments_{length}", _compute_window_moments(value, length)
            )
        )
        computed_lengths.append(length)
    return bars


def _compute_window_moments(value: Column, length: int) -> Column:
    window = trailing(length)
    variance = F.var_pop(value).over(window)
    # Averaging identical values can introduce floating-point error, which pooling would turn into nonzero variance.
    mean = F.when(variance == 0, F.max(value).over(window)).otherwise(
        F.avg(value).over(window)
    )
    return F.struct(
        *alias_columns(
            {"count": F.count(value).over(window), "mean": mean, "variance": variance}
        )
    )


def _with_pooled_moments(bars: DataFrame, length: int, base_length: int) -> DataFrame:
    lagged_moments = {
        f"part_{lag}": F.lag(get_moments_column(base_length), lag).over(
            date_ordered_window()
        )
        for lag in range(base_length, length, base_length)
    }
    parts = [get_moments_column(base_length), *map(F.col, lagged_moments)]
    count = sum(null_to_zero(part["count"]) for part in parts)
    reference_mean = F.coalesce(*[part.mean for part in parts])

    def weighted_mean(values: Iterable[Column]) -> Column:
        return F.try_divide(
            sum(
                null_to_zero(part["count"] * value)
                for part, value in zip(parts, values)
            ),
            count,
        )

    mean = F.col("pooled_mean")
    variance = weighted_mean(
        part.variance + (part.mean - mean) * (part.mean - mean) for part in parts
    )
    return (
        bars.withColumns(lagged_moments)
        .withColumn(
            "pooled_mean",
            reference_mean
            + weighted_mean(part.mean - reference_mean for part in parts),
        )
        .withColumn(
            f"moments_{length}",
            F.struct(
                *alias_columns({"count": count, "mean": mean, "variance": variance})
            ),
        )
        .drop("pooled_mean", *lagged_moments)
    )
