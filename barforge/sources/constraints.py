"""Validation of primary key and NOT NULL constraints, which file-based tables do not enforce."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.functions.dates import month_start
from barforge.functions.rows import null_to_zero
from barforge.operators.scopes import get_day_bit
from barforge.schemas import BAR_KEY

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows have a duplicate primary key or a null in a required column."""


def constraint_violations(
    df: DataFrame, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Return one row per violating key, with its ``occurrences`` and a ``lacks_value`` flag for NOT NULL violations."""
    return (
        df.groupBy(*key)
        .agg(
            F.count("*").alias("occurrences"),
            F.bool_or(_has_null_required_column(schema)).alias("lacks_value"),
        )
        .filter((F.col("occurrences") > 1) | F.col("lacks_value"))
    )


def enforce_constraints(df: DataFrame, schema: StructType, key: Sequence[str]) -> None:
    """Raise ``ConstraintError`` with a few examples if any row violates a constraint."""
    if tuple(key) == BAR_KEY and _find_invalid_months(df, schema).isEmpty():
        return
    examples = (
        constraint_violations(df, schema, key).orderBy(*key).take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        raise ConstraintError(
            f"Repeated keys or missing values, such as {[row.asDict() for row in examples]}"
        )


def _find_invalid_months(bars: DataFrame, schema: StructType) -> DataFrame:
    """Find symbol-months with a null required value or duplicate dates. Shuffles monthly aggregates, not every key."""
    distinct_days = null_to_zero(
        F.bit_count(F.bit_or(get_day_bit(F.dayofmonth("trade_date"))))
    )
    is_invalid = (F.count("*") > distinct_days) | F.bool_or(
        _has_null_required_column(schema)
    )
    return (
        bars.groupBy("symbol", month_start(F.col("trade_date")))
        .agg(is_invalid.alias("is_faulty"))
        .filter("is_faulty")
    )


def _has_null_required_column(schema: StructType) -> Column:
    return reduce(
        operator.or_,
        [F.col(field.name).isNull() for field in schema if not field.nullable],
        F.lit(False),
    )
