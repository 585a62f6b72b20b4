"""Tests for load windows, scopes, and scoped overwrites of the bar tables."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barforge.operators.calendars import explode_last_weekdays
from barforge.operators.runs import resolve_runs
from barforge.operators.scopes import (
    Scope,
    resolve_window_masks,
    inside,
    filter_outside_masks,
)
from barforge.plans.replace import load_scope, publish_scope
from barforge.sources.constraints import ConstraintError
from tests.builders import (
    bar,
    get_closes_by_key,
    day,
    make_df,
    timestamp_at_hour,
    make_bar_series,
)
from tests.comparing import records

RECORD_SCHEMA = "symbol string, trade_date date, close_price double"


def test_window_precedence_is_overrides_then_interval_then_trigger_time(spark):
    friday = datetime(2025, 1, 24, 6, tzinfo=UTC)
    monday = datetime(2025, 1, 27, 6, tzinfo=UTC)
    weekend = {"interval_start": friday, "interval_end": monday}
    cases = [
        (weekend, ("2025-01-24", "2025-01-26", "ok")),
        ({}, ("2024-12-31", "2024-12-31", "ok")),
        (
            {**weekend, "end_override": "\t2025-01-10 "},
            ("2025-01-10", "2025-01-10", "ok"),
        ),
        (
            {"start_override": "2025-01-10", "end_override": "2025-01-09"},
            ("2025-01-10", "2025-01-09", "reversed"),
        ),
        (
            {"start_override": "2025-01-10", "end_override": "2025-01"},
            ("None", "None", "bad_date"),
        ),
        ({"symbols": [None]}, ("2024-12-31", "2024-12-31", "no_symbols")),
    ]
    rows = [
        {"run_id": n, "symbols": ["A"], "triggered_at": timestamp_at_hour(23), **case}
        for n, (case, _) in enumerate(cases)
    ]
    resolved = (
        resolve_runs(make_df(spark, "load_runs", rows)).orderBy("run_id").collect()
    )
    assert [
        (str(row.start_date), str(row.end_date), row.status) for row in resolved
    ] == [expected for _, expected in cases]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(-40, 100), st.integers(-2, 70)), max_size=12))
def test_overlapping_windows_assign_each_day_to_last_window(spark, spans):
    rows = [
        ("A", day(start), day(start + length), priority)
        for priority, (start, length) in enumerate(spans)
    ]
    masks = resolve_window_masks(
        make_df(spark, "symbol string, start_date date, end_date date, turn int", rows),
        ["turn"],
    )
    bars = make_df(spark, "raw_bars", make_bar_series("A", [1.0] * 230, first=-50))

    expected = {
        ("A", start + offset): priority
        for priority, (start, length) in enumerate(spans)
        for offset in range(length + 1)
    }
    assert (
        get_closes_by_key(inside(bars, masks).withColumn("close_price", F.col("turn")))
        == expected
    )
    assert (
        get_closes_by_key(filter_outside_masks(bars, masks)).keys()
        == get_closes_by_key(bars).keys() - expected.keys()
    )


def test_load_replaces_window_and_fills_missing_columns(spark, warehouse):
    warehouse.raw.overwrite(
        make_df(spark, "raw_bars", [*make_bar_series("O'B=F", [10.0] * 5), bar("B", 3)])
    )
    batch = make_df(spark, RECORD_SCHEMA, [("O'B=F", day(3), 30.0)])
    for _ in range(2):
        assert (
            load_scope(
                warehouse, Scope(day(2), day(4), ["O'B=F"]), batch, timestamp_at_hour(1)
            )
            == 1
        )

    assert get_closes_by_key(warehouse.raw.read()) == {
        ("O'B=F", 1): 10,
        ("O'B=F", 3): 30,
        ("O'B=F", 5): 10,
        ("B", 3): 10,
    }
    (loaded,) = records(warehouse.raw.read().filter("close_price = 30"))
    assert (loaded["source"], loaded["raw_payload"], loaded["volume"]) == (
        "vendor",
        "{}",
        None,
    )
    assert loaded["ingested_at"] == timestamp_at_hour(1)


def test_empty_load_clears_entire_month(spark, warehouse):
    warehouse.raw.overwrite(make_df(spark, "raw_bars", [bar("A", 1), bar("A", 40)]))
    assert (
        load_scope(
            warehouse, Scope(day(1), day(31), ["A"]), make_df(spark, RECORD_SCHEMA, [])
        )
        == 0
    )
    assert get_closes_by_key(warehouse.raw.read()) == {("A", 40): 10.0}


def test_records_outside_window_are_inserted_unless_key_exists(spark, warehouse):
    scope = Scope(day(1), day(2), ["A"])
    out_of_window_df = make_df(spark, RECORD_SCHEMA, [("A", day(40), 1.0)])
    load_scope(warehouse, scope, out_of_window_df)
    with pytest.raises(ConstraintError):
        load_scope(warehouse, scope, out_of_window_df)
    assert get_closes_by_key(warehouse.raw.read()) == {("A", 40): 1.0}


def test_explicit_null_source_is_not_defaulted(spark, warehouse):
    batch = make_df(
        spark, f"{RECORD_SCHEMA}, source string", [("A", day(1), 1.0, None)]
    )
    with pytest.raises(ConstraintError):
        load_scope(warehouse, Scope(day(1), day(1), ["A"]), batch)


def test_rejects_reversed_scope_and_load_without_symbols(spark, warehouse):
    with pytest.raises(ValueError, match="before its start"):
        Scope(day(2), day(1))
    with pytest.raises(ValueError, match="must name its symbols"):
        load_scope(
            warehouse, Scope(day(1), day(2), []), make_df(spark, RECORD_SCHEMA, [])
        )


@pytest.mark.parametrize(
    "symbols, expected",
    [
        (["A"], {("A", 2): 20, ("A", 9): 10, ("GONE", 2): 10}),
        ([], {("A", 2): 20, ("A", 9): 10, ("B", 3): 20}),
    ],
    ids=["listed symbols", "an empty list means all"],
)
def test_publish_replaces_only_bars_in_scope(spark, warehouse, symbols, expected):
    warehouse.raw.overwrite(
        make_df(
            spark, "raw_bars", [bar("A", 2, 20.0), bar("A", 9, 20.0), bar("B", 3, 20.0)]
        )
    )
    warehouse.published.overwrite(
        make_df(spark, "published_bars", [bar("A", 3), bar("A", 9), bar("GONE", 2)])
    )
    assert publish_scope(warehouse, Scope(day(2), day(3), symbols)) == list(
        expected.values()
    ).count(20)
    assert get_closes_by_key(warehouse.published.read()) == expected


def test_explode_last_weekdays_skips_weekend(spark):
    days = explode_last_weekdays(spark.range(1), F.lit(date(2025, 2, 2)), 3).collect()
    assert [str(row.trade_date) for row in days] == [
        "2025-01-29",
        "2025-01-30",
        "2025-01-31",
    ]
    with pytest.raises(ValueError):
        explode_last_weekdays(spark.range(1), F.lit(day(1)), 0)
