"""Numeric helpers for cleaning prices and volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_LIMIT = float(2**63)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_positive(value: Column) -> Column:
    """Return true for finite values greater than zero."""
    return (value > 0) & (value < float("inf"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving all other values, including infinities, unchanged."""
    return F.nanvl(value, F.lit(None).cast("double"))


def truncate_volume(volume: Column) -> Column:
    """Truncate a floating-point volume toward zero, returning null for NaN, infinity or bigint overflow."""
    return F.when(
        (volume >= -_LONG_LIMIT) & (volume < _LONG_LIMIT), volume.try_cast("bigint")
    )


def percent_change(before: Column, after: Column) -> Column:
    return (after / before - 1) * 100


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle elements if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
