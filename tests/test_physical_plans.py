"""Regression tests for the physical plan properties that let queries scale."""

import re

import pytest

from barforge.registry import discover_queries

QUERIES = discover_queries()
QUERIES_BY_SHUFFLE_COUNT = {
    0: [
        "resolve_load_windows",
        "flatten_vendor_frames",
        "apply_load_defaults",
        "payload_mismatches",
        "ohlc_violations",
    ],
    1: [
        "volatility_metrics",
        "materialize_view",
        "normalize_vendor_bars",
        "multi_length_bands",
        "band_excursions",
        "band_squeezes",
        "band_reversion_trades",
        "average_crossovers",
        "return_volatility",
        "max_drawdown",
        "value_at_risk",
        "price_spikes",
        "stale_price_runs",
        "fill_calendar",
        "reconcile_counts",
        "period_bars",
        "review_sample",
    ],
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        (name, count)
        for count, names in QUERIES_BY_SHUFFLE_COUNT.items()
        for name in names
    ],
)
def test_one_scan_per_table_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    table_locations = set(re.findall("Location: .*", plan))
    assert (operators(plan, "Scan"), operators(plan, "Exchange")) == (
        len(table_locations),
        shuffles,
    )
    assert not re.search("Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "run_outcomes",
        "count_scope",
        "filter_scope",
        "missing_day_ranges",
        "symbol_coverage",
    ],
)
def test_range_matching_uses_equi_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(name))


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(trade_date,2024-08-15)" in plan_of("filter_date_range")
    assert (
        "ReadSchema: struct<symbol:string,trade_date:date,close_price:double>"
        in plan_of("volatility_metrics")
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_daily_movers"))


@pytest.mark.parametrize(
    "name, function, calls",
    [
        ("apply_load_defaults", "from_json", 1),
        ("payload_mismatches", "from_json(ArrayType(StructType", 1),
        ("payload_mismatches", "from_json(ArrayType(MapType", 1),
        ("price_spikes", "sort_array", 2),
    ],
)
def test_expensive_expressions_are_not_duplicated(plan_of, name, function, calls):
    assert plan_of(name).count(f"{function}(") == calls
