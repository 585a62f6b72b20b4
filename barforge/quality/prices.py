"""Quality checks on stored bars that are not covered by the standard audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import is_weekday, month_start
from barforge.functions.numbers import finite_or_null, nan_to_null, sorted_median
from barforge.functions.payloads import (
    allow_duplicate_json_keys,
    variant_to_number,
    parse_json_object,
    json_text,
    expected_payload_values,
    payload_matches_fast,
)
from barforge.functions.rows import (
    all_matching_labels,
    first_matching_label,
    filter_without_pushdown,
    alias_columns,
    null_to_zero,
    explode_records,
)
from barforge.operators.distributions import describe
from barforge.operators.series import (
    date_ordered_window,
    assign_streak_ids,
    filter_priced_bars,
)
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def get_price_violation_conditions() -> dict[str, Column]:
    """Return the conditions that flag inconsistent or non-positive OHLC prices, keyed by violation name."""
    open_price, high_price, low_price, close_price = (
        nan_to_null(F.col(column)) for column in PRICE_COLUMNS
    )
    return {
        "high_below_low": high_price < low_price,
        "open_outside": (open_price > high_price) | (open_price < low_price),
        "close_outside": (close_price > high_price) | (close_price < low_price),
        "not_positive": F.least(open_price, high_price, low_price, close_price) <= 0,
    }


def find_invalid_bars(bars_df: DataFrame) -> DataFrame:
    """Return one row per bar and ``violation``, covering invalid OHLC prices and weekend trade dates."""
    violation_conditions = {
        **get_price_violation_conditions(),
        "weekend": ~is_weekday(F.col("trade_date")),
    }
    return bars_df.select(
        *BAR_KEY,
        F.explode(all_matching_labels(violation_conditions)).alias("violation"),
        "source"
    )


def find_stale_price_streaks(bars_df: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find streaks of at least ``min_bars`` consecutive bars with the same finite close price."""
    closes_df = bars_df.select(
        *BAR_KEY, finite_or_null(F.col("close_price")).alias("close_price"), "volume"
    )
    return (
        assign_streak_ids(closes_df, "close_price")
        .filter(F.col("close_price").isNotNull())
        .groupBy("symbol", "stretch")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("bars"),
            F.min("close_price").alias("close_price"),
            null_to_zero(F.sum("volume")).alias("traded_volume"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("stretch")
    )


def with_rolling_median(
    bars_df: DataFrame, value: Column, half_window: int
) -> DataFrame:
    """Add the rolling count, ``median`` and ``mad`` of ``value`` over a centered window of ``half_window`` rows per side."""
    window_values = F.col("neighbourhood")
    abs_deviations = F.sort_array(
        F.transform(window_values, lambda x: F.abs(x - F.col("median")))
    )
    return (
        bars_df.withColumn(
            "neighbourhood",
            F.sort_array(
                F.collect_list(value).over(
                    date_ordered_window().rowsBetween(-half_window, half_window)
                )
            ),
        )
        .withColumns(
            {
                "neighbours": F.size(window_values),
                "median": sorted_median(window_values),
            }
        )
        .withColumn("neighbourhood", abs_deviations)
        .withColumn("mad", sorted_median(window_values))
        .drop("neighbourhood")
    )


def detect_spikes(
    bars_df: DataFrame, half_window: int = 10, threshold: float = 5.0
) -> DataFrame:
    """Find close prices more than ``threshold`` robust standard deviations from the rolling median (Hampel filter)."""
    close_price = F.col("close_price")
    score = F.try_divide(
        F.abs(close_price - F.col("median")), MAD_TO_SIGMA * F.col("mad")
    )
    is_spike = (F.col("neighbours") > half_window) & (score > threshold)
    return filter_without_pushdown(
        with_rolling_median(filter_priced_bars(bars_df), close_price, half_window),
        is_spike,
    ).select(
        *BAR_KEY,
        close_price,
        F.col("median").alias("median_close"),
        "mad",
        score.alias("score")
    )


def find_payload_mismatches(raw_df: DataFrame) -> DataFrame:
    """Return one row per raw bar and payload field that is 'absent' or 'differs' from the corresponding column.

    An 'unreadable' or 'empty' payload produces a single row with the field name '*'.
    """
    allow_duplicate_json_keys(raw_df.sparkSession)
    payload_fields = F.col("members")

    def build_result(field: str, problem_conditions: dict[str, Column]) -> Column:
        return F.struct(
            *alias_columns(
                {
                    "field_name": field,
                    "problem": first_matching_label(problem_conditions),
                }
            )
        )

    def check_field(field: str, expected: Column) -> Column:
        actual = payload_fields[field]
        is_equal = (
            json_text(actual) == expected
            if field in BAR_KEY
            else variant_to_number(actual) == expected.cast("double")
        )
        is_match = F.when(expected.isNull(), F.is_variant_null(actual)).otherwise(
            is_equal
        )
        return build_result(
            field, {"absent": actual.isNull(), "differs": ~is_match.eqNullSafe(True)}
        )

    field_results = F.array(
        *[
            check_field(field, expected)
            for field, expected in expected_payload_values().items()
        ]
    )
    payload_results = F.array(
        build_result(
            "*",
            {
                "unreadable": payload_fields.isNull(),
                "empty": F.size(payload_fields) == 0,
            },
        )
    )
    return (
        raw_df.filter(~payload_matches_fast(F.col("raw_payload")))
        .withColumn("members", parse_json_object(F.col("raw_payload")))
        .select(
            *BAR_KEY,
            F.inline(
                F.when(F.size(payload_fields) > 0, field_results).otherwise(
                    payload_results
                )
            )
        )
        .filter(F.col("problem").isNotNull())
    )


def profile_measures(raw_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics of each measure's finite values, per source and month."""
    measure_records = (
        {"column_name": name, "value": finite_or_null(F.col(name).cast("double"))}
        for name in MEASURE_COLUMNS
    )
    unpivoted_df = raw_df.select(
        "source",
        month_start(F.col("trade_date")).alias("month_start"),
        explode_records(measure_records),
    )
    group_columns = ["source", "month_start", "column_name"]
    count_columns = ["row_count", "missing_count", "distinct_count"]
    return describe(unpivoted_df, group_columns).select(
        *group_columns,
        *count_columns,
        "min_value",
        "max_value",
        "mean_value",
        "median_value"
    )
