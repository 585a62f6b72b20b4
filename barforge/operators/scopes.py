"""Filter bars by symbol and date.

A ``Scope`` is a single selection, known when the job starts. A *window table* holds any number of selections
as rows of ``symbol``, ``start_date`` and ``end_date``, with both bounds inclusive.

Joining bars to windows on symbol alone would compare every bar of a frequently requested symbol with each of
its windows. Windows are therefore split into *masks*: one row per calendar ``month``, with the covered days
stored as a bitmask in ``days``. Masks can be equi-joined to bars, and overlaps are resolved with bitwise operations.
Spark's size estimate ignores that one request explodes into many masks, so join hints prevent broadcasting them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions.dates import month_start
from barforge.functions.rows import null_to_zero
from barforge.operators.skew import BROADCAST_ROWS
from barforge.runtime import materialize_with_metrics

# Number of entries in a symbol's month map that use about as much memory as one narrow broadcast row.
_MONTHS_PER_ROW = 10


@dataclass(frozen=True)
class Scope:
    """An inclusive date range for the listed symbols, or for all symbols if none is listed."""

    start_date: date
    end_date: date
    symbols: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.end_date < self.start_date:
            raise ValueError(
                f"The scope ends on {self.end_date}, before its start on {self.start_date}."
            )

    def describe(self) -> str:
        """Return a canonical description that is identical for equivalent scopes."""
        return f"{self.start_date} to {self.end_date} of {sorted(set(self.symbols)) if self.symbols else 'all'}"

    def contains(self) -> Column:
        """Return a predicate for the bars in this scope that can be pushed down to the file scan."""
        # Pass dates as strings: PySpark cannot convert dates before the year 1000, such as an open-ended start.
        bounds = [
            F.lit(day.isoformat()).cast("date")
            for day in (self.start_date, self.end_date)
        ]
        in_range = F.col("trade_date").between(*bounds)
        return (
            in_range & F.col("symbol").isin(*self.symbols) if self.symbols else in_range
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``symbol`` and ``trade_date``. The symbol is null if the scope covers all symbols."""
        offsets = spark.range(
            (self.end_date - self.start_date).days + 1, numPartitions=1
        )
        return offsets.select(
            F.explode(F.lit(list(self.symbols or [None])).cast("array<string>")).alias(
                "symbol"
            ),
            F.date_add(F.lit(self.start_date), F.col("id").cast("int")).alias(
                "trade_date"
            ),
        )


def compute_extent(bars: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count``, ``first_date`` and ``last_date`` of a bar table."""
    return bars.agg(
        F.count("*").alias("row_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def get_full_scope(bars: DataFrame) -> Scope | None:
    """Return the scope that spans a bar table, or None if the table is empty."""
    extent = compute_extent(bars).first()
    return Scope(extent.first_date, extent.last_date) if extent.first_date else None


def clip_windows(
    windows: DataFrame, first_day: int | None, last_day: int | None
) -> DataFrame:
    """Clip windows to a range of epoch days, where None is unbounded. Windows outside the range end up reversed."""
    min_date, max_date = (
        F.date_from_unix_date(F.lit(day).cast("int")) for day in (first_day, last_day)
    )
    return windows.withColumns(
        {
            "start_date": F.greatest("start_date", min_date),
            "end_date": F.least("end_date", max_date),
        }
    )


def month_pieces(windows: DataFrame) -> DataFrame:
    """Split windows into monthly masks, keeping their other columns. Reversed windows are dropped."""
    start = F.col("start_date")
    end = F.col("end_date")
    month = F.col("month")
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    first_day = F.dayofmonth(F.greatest(start, month))
    last_day = F.dayofmonth(F.least(end, F.last_day(month)))
    return (
        windows.filter(start <= end)
        .withColumn("month", F.explode(F.sequence(F.lit(0), month_diff)))
        .withColumn("month", F.add_months(month_start(start), month))
        .withColumn("days", get_day_bit(last_day + 1) - get_day_bit(first_day))
        .drop("start_date", "end_date")
    )


def resolve_window_masks(windows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign each covered day to the last window in ``order`` that covers it (last write wins).

    This is equivalent to applying the windows sequentially. The resulting masks keep the ``order`` columns
    and do not overlap. Identical masks are deduplicated before the shuffle, and a month has only 496 possible
    day ranges, which caps the rows a task sees per symbol and month regardless of the number of requests.
    """
    newer_masks_window = (
        Window.partitionBy("symbol", "month")
        .orderBy(F.desc("latest"), "days")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        month_pieces(windows)
        .groupBy("symbol", "month", "days")
        .agg(F.max(F.struct(*order)).alias("latest"))
        .withColumn(
            "days",
            F.col("days").bitwiseAND(
                F.bitwise_not(null_to_zero(F.bit_or("days").over(newer_masks_window)))
            ),
        )
        .filter(F.col("days") != 0)
        .select("symbol", "month", "days", "latest.*")
    )


def get_effective_masks(
    windows: DataFrame, applied_windows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the masks of ``windows``, minus the days superseded by a new or applied window later in ``order``."""
    columns = [*order, "symbol", "start_date", "end_date"]
    all_windows = windows.select(*columns, F.lit(True).alias("is_new")).unionByName(
        applied_windows.select(*columns, F.lit(False).alias("is_new"))
    )
    return (
        resolve_window_masks(all_windows, (*order, "is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def inside(bars: DataFrame, masks: DataFrame, also_on: Sequence[str] = ()) -> DataFrame:
    """Join each bar to every mask that covers it, adding the mask's other columns. ``also_on`` adds join keys."""
    return (
        bars.withColumn("month", month_start(F.col("trade_date")))
        .join(masks.hint("merge"), ["symbol", "month", *also_on])
        .filter(_covers_trade_date(F.col("days")))
        .drop("month", "days")
    )


def filter_inside_owner_masks(
    bars: DataFrame, masks: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the bars covered by a mask with the same ``join_keys``, which must include the symbol.

    These are the only equi-join keys, so bars bucketed by them are not shuffled. Each bar is compared with every
    mask for its key, so a key should have at most one mask per month.
    """
    day = F.datediff("trade_date", "month") + 1
    is_covered = day.between(1, 31) & (F.col("days").bitwiseAND(get_day_bit(day)) != 0)
    key_conditions = [
        F.col(f"bar.{name}") == F.col(f"piece.{name}") for name in join_keys
    ]
    return bars.alias("bar").join(
        masks.alias("piece").hint("merge"), [*key_conditions, is_covered], "left_semi"
    )


def filter_outside_masks(bars: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the bars not covered by any mask.

    Masks are aggregated into one row per symbol and, if small enough, broadcast to avoid shuffling the bars.
    """
    month_map = F.map_from_entries(F.collect_list(F.struct("month", "days"))).alias(
        "covered_days"
    )
    masks_by_symbol = (
        merge_masks(masks)
        .groupBy(F.col("symbol").alias("covered_symbol"))
        .agg(month_map)
    )
    coverage, (symbol_count, entry_count) = materialize_with_metrics(
        masks_by_symbol, F.count("*"), null_to_zero(F.sum(F.size("covered_days")))
    )
    can_broadcast = max(symbol_count, entry_count // _MONTHS_PER_ROW) <= BROADCAST_ROWS
    days = F.try_element_at("covered_days", month_start(F.col("trade_date")))
    is_covered = (F.col("symbol") == F.col("covered_symbol")) & _covers_trade_date(days)
    return bars.join(
        coverage.hint("broadcast" if can_broadcast else "merge"),
        is_covered,
        "left_anti",
    )


def build_monthly_flag_masks(bars: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Return one row per symbol and month with a bitmask per flag, set for days on which a bar meets its condition.

    A set bit corresponds to exactly one bar only if ``repeats_day`` is false, i.e. the month has no duplicate dates.
    """
    day_bit = get_day_bit(F.dayofmonth("trade_date"))
    return (
        bars.dropna(subset=["symbol", "trade_date"])
        .groupBy("symbol", month_start(F.col("trade_date")).alias("month"))
        .agg(
            (F.count("*") > F.bit_count(F.bit_or(day_bit))).alias("repeats_day"),
            *[
                F.bit_or(F.when(condition, day_bit)).alias(name)
                for name, condition in flags.items()
            ],
        )
    )


def count_flagged_days(
    flag_masks: DataFrame, masks: DataFrame, flag_names: Sequence[str]
) -> DataFrame:
    """Join ``masks`` to the output of ``build_monthly_flag_masks`` and count the days each covers per flag."""
    counts = {
        name: F.bit_count(F.col(name).bitwiseAND(F.col("days"))).cast("bigint")
        for name in flag_names
    }
    # A sort-merge join buffers the right side's rows per key, so keep the potentially skewed masks on the left.
    return (
        masks.join(
            flag_masks.select("symbol", "month", *flag_names).hint("merge"),
            ["symbol", "month"],
        )
        .withColumns(counts)
        .drop("month", "days")
    )


def filter_by_months(bars: DataFrame, months: DataFrame, month_count: int) -> DataFrame:
    """Return the bars whose symbol and month are in ``months``, which is broadcast if small to avoid a shuffle."""
    month_keys = months.select(
        F.col("symbol").alias("listed_symbol"), F.col("month").alias("listed_month")
    )
    join_conditions = [
        F.col("symbol") == F.col("listed_symbol"),
        month_start(F.col("trade_date")) == F.col("listed_month"),
    ]
    return bars.join(
        month_keys.hint("broadcast" if month_count <= BROADCAST_ROWS else "merge"),
        join_conditions,
        "left_semi",
    )


def intersect_masks_with_bars(bars: DataFrame, masks: DataFrame) -> DataFrame:
    """Return one mask per symbol and month, restricted to the days in ``masks`` that have a bar."""
    month = month_start(F.col("trade_date"))
    day_bit = get_day_bit(F.dayofmonth("trade_date"))
    # Union and aggregate once; with a join, each task would hold an aggregation and a sort for each side in memory.
    return (
        bars.select("symbol", month.alias("month"), day_bit.alias("held_days"))
        .unionByName(masks.select("symbol", "month", "days"), allowMissingColumns=True)
        .groupBy("symbol", "month")
        .agg(F.bit_or("days").bitwiseAND(F.bit_or("held_days")).alias("days"))
        .filter(F.col("symbol").isNotNull() & (F.col("days") != 0))
    )


def merge_masks(masks: DataFrame) -> DataFrame:
    """Combine masks into one per symbol and month with a bitwise OR."""
    return masks.groupBy("symbol", "month").agg(F.bit_or("days").alias("days"))


def get_mask_partitions(masks: DataFrame) -> DataFrame:
    """Return each mask's ``symbol`` and month (as ``trade_date``) for partition pruning."""
    return masks.select("symbol", F.col("month").alias("trade_date"))


def get_day_bit(day_of_month: Column) -> Column:
    """Return the bit that represents a day in a monthly mask."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), day_of_month)


def _covers_trade_date(days: Column) -> Column:
    return days.bitwiseAND(get_day_bit(F.dayofmonth("trade_date"))) != 0
