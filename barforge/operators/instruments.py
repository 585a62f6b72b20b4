"""Joins to the instruments table. It grows with the market, so Spark decides by size whether to broadcast it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.skew import broadcast_if_small
from barforge.runtime import materialize_with_count


def join_instrument_columns(
    df: DataFrame, instruments: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given instrument columns, which are null for unlisted symbols."""
    return df.join(instruments.select("symbol", *columns), "symbol", "left")


def listed(df: DataFrame, instruments: DataFrame, *columns: str) -> DataFrame:
    """The rows of listed symbols, with the given instrument columns."""
    return df.join(instruments.select("symbol", *columns), "symbol")


def flag_listed_symbols(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag indicating whether each row's symbol is in ``instruments``."""
    flagged = join_instrument_columns(
        df, instruments.withColumn("is_listed", F.lit(True)), "is_listed"
    )
    return flagged.withColumn("is_listed", F.col("is_listed").isNotNull())


def flag_listed_symbols_skewed(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``is_listed`` like ``flag_listed_symbols``, for input that may be heavily skewed by symbol.

    Only distinct symbols are joined to ``instruments``. If the unlisted symbols are few enough to broadcast,
    ``df`` is not shuffled.
    """
    unlisted_symbols, unlisted_count = materialize_with_count(
        df.select("symbol").distinct().join(instruments, "symbol", "left_anti")
    )
    flagged = df.join(
        broadcast_if_small(
            unlisted_symbols.withColumn("is_listed", F.lit(False)), unlisted_count
        ),
        "symbol",
        "left",
    )
    return flagged.withColumn(
        "is_listed", F.coalesce("is_listed", F.col("symbol").isNotNull())
    )
