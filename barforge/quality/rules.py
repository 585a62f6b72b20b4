"""Declarative data quality rules. There is no failure threshold: a single violating row fails a rule."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from barforge.functions.numbers import nan_to_null


def _has_column(
    schema: StructType, column: str, data_type: type[DataType] = DataType
) -> bool:
    return column in schema.names and isinstance(schema[column].dataType, data_type)


def _without_nan(schema: StructType, column: str) -> Column:
    is_floating_point = isinstance(schema[column].dataType, DoubleType | FloatType)
    return nan_to_null(F.col(column)) if is_floating_point else F.col(column)


@dataclass(frozen=True)
class Rule(ABC):
    name: str

    def fits(self, schema: StructType) -> bool:
        """Return whether the rule can be evaluated against ``schema``. If not, it fails with a null violation count."""
        return True

    def succeeds(
        self, schema: StructType, row_count: Column, violation_count: Column
    ) -> Column:
        return violation_count == 0


@dataclass(frozen=True)
class ColumnSet(Rule):
    """Require the table to have exactly these column names, in any order."""

    columns: Sequence[str]

    def succeeds(
        self, schema: StructType, row_count: Column, violation_count: Column
    ) -> Column:
        return F.lit(set(schema.names) == set(self.columns))


@dataclass(frozen=True)
class RowCount(Rule):
    """Require the row count to be greater than ``above``."""

    above: int = 0

    def succeeds(
        self, schema: StructType, row_count: Column, violation_count: Column
    ) -> Column:
        return row_count > self.above


@dataclass(frozen=True)
class UniqueKey(Rule):
    """Require ``columns`` to form a unique key. Every row with a duplicate key counts as a violation."""

    columns: Sequence[str]

    def fits(self, schema: StructType) -> bool:
        return all(_has_column(schema, column) for column in self.columns)

    def offenders(self, occurrences: Column) -> Column:
        """Return the number of violations that one duplicate key contributes."""
        return occurrences


@dataclass(frozen=True)
class UniqueValues(UniqueKey):
    """Like ``UniqueKey``, but each duplicate key counts as one violation, and keys containing a null are ignored."""

    def offenders(self, occurrences: Column) -> Column:
        all_non_null = F.least(
            F.lit(True), *[F.col(column).isNotNull() for column in self.columns]
        )
        return all_non_null.cast("bigint")


@dataclass(frozen=True)
class RowRule(Rule):
    """Base class for rules that evaluate each row independently."""

    @abstractmethod
    def offends(self, schema: StructType) -> Column:
        """Return a condition that is true for rows that violate the rule. Null is treated as false."""


@dataclass(frozen=True)
class NotNull(RowRule):
    column: str
    nan_is_null: bool = True

    def fits(self, schema: StructType) -> bool:
        return _has_column(schema, self.column)

    def offends(self, schema: StructType) -> Column:
        return (
            _without_nan(schema, self.column)
            if self.nan_is_null
            else F.col(self.column)
        ).isNull()


@dataclass(frozen=True)
class Between(RowRule):
    """Require a numeric column to be within the optional inclusive bounds. Null and NaN values are ignored."""

    column: str
    minimum: float | None = None
    maximum: float | None = None

    def fits(self, schema: StructType) -> bool:
        return _has_column(schema, self.column, NumericType)

    def offends(self, schema: StructType) -> Column:
        value = _without_nan(schema, self.column)
        return (value < F.lit(self.minimum)) | (value > F.lit(self.maximum))


@dataclass(frozen=True)
class InSet(RowRule):
    """Require a string column to match one of a short list of ``allowed`` values. Nulls are ignored."""

    column: str
    allowed: Sequence[str]

    def fits(self, schema: StructType) -> bool:
        return _has_column(schema, self.column, StringType)

    def offends(self, schema: StructType) -> Column:
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(*self.allowed)


@dataclass(frozen=True)
class ForbiddenCondition(RowRule):
    """Require that no row matches a SQL condition, which may also reference helper columns joined to the table."""

    condition: str

    def offends(self, schema: StructType) -> Column:
        return F.expr(self.condition)
