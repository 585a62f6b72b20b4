"""Helpers for labelling and reshaping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each expression or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(otherwise)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls, such as those from an outer join or an empty sum, with zero."""
    return F.coalesce(column, F.lit(0))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while blocking predicate pushdown.

    Spark pushes a regular filter below the projections it depends on, duplicating their expressions for each
    reference. It cannot push a filter through the generator that produces its input.
    """
    return (
        df.withColumn("is_kept", F.explode(F.array(condition)))
        .filter("is_kept")
        .drop("is_kept")
    )
