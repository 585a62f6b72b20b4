"""Test queries on small inputs against hand-calculated results."""

import pytest

from barforge.analytics import queries as analytics
from barforge.operators.queries import missing_day_ranges
from barforge.plans.queries import promote_full_history
from barforge.plans.replace import publish_runs
from barforge.quality.rule_table import read_rules
from tests.builders import bar, day, make_df, run, make_bar_series


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables and returns sorted rows with floats rounded."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            make_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
        rows = query(spark, str(tmp_path)).collect()
        return sorted(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_query


def test_max_drawdown(result):
    bars = [
        *make_bar_series("A", [10.0, 20.0, 15.0, 20.0, 5.0, 19.0, 20.0]),
        *make_bar_series("B", [1.0, 2.0]),
        *make_bar_series("C", [4.0, 3.0]),
    ]
    assert result(analytics.max_drawdown, published_bars=bars) == [
        ("A", 0.75, day(2), day(5), day(7)),
        ("B", 0.0, None, None, None),
        ("C", 0.25, day(1), day(2), None),
    ]


def test_value_at_risk(result):
    # Five losses from 50% down to 10%, each recovered the next day, then a 20% loss after 100 returns.
    closes = (
        [close for low in (50.0, 60.0, 70.0, 80.0, 90.0) for close in (100.0, low)]
        + [100.0] * 91
        + [80.0]
    )
    actual = result(
        analytics.value_at_risk, published_bars=make_bar_series("A", closes)
    )
    assert actual == [("A", day(102), -0.2, 0.1, 0.3, True)]


def test_continuous_contract(result):
    bars = [
        *make_bar_series("near", [10.0, 20.0, 99.0]),
        *make_bar_series("far", [11.0, 30.0, 33.0]),
    ]
    instruments = [("near", "oil", "P", day(2)), ("far", "oil", "P", day(30))]
    assert result(
        analytics.continuous_contract, published_bars=bars, instruments=instruments
    ) == [
        ("P", day(1), "near", 10.0, False, 15.0),
        ("P", day(2), "near", 20.0, False, 30.0),
        ("P", day(3), "far", 33.0, True, 33.0),
    ]


def test_band_reversion_trades(result):
    closes = [100.0] * 19 + [80.0, 70.0, 104.0] + [100.0] * 19 + [50.0]
    assert result(
        analytics.band_reversion_trades, published_bars=make_bar_series("A", closes)
    ) == [
        ("A", day(20), 80.0, day(22), 104.0, 30.0),
        ("A", day(42), 50.0, None, None, None),
    ]


def test_missing_day_ranges(result):
    # Tuesday is missing. Friday and Monday form a single gap despite the Sunday bar between them.
    published = [bar("A", day_number) for day_number in (1, 3, 4, 7, 9)]
    assert result(
        missing_day_ranges, published_bars=published, raw_bars=[bar("A", 8)]
    ) == [
        ("A", day(2), day(2), 1, 0),
        ("A", day(5), day(8), 2, 1),
    ]


def test_promote_full_history(result):
    instruments = [
        ("A", "oil", "good"),
        ("B", "oil", "flawed"),
        ("C", "oil", "partial"),
        ("D", "oil", "partial"),
    ]
    raw = [*make_bar_series("A", [10.0] * 21, first=2), bar("B", 1, 0.0), bar("C", 1)]
    published = [bar("A", 1), bar("B", 1)]
    assert result(
        promote_full_history,
        instruments=instruments,
        raw_bars=raw,
        published_bars=published,
    ) == [
        ("flawed", "audit_failed", day(1), day(1), 1, 1, 0),
        ("good", "published", day(2), day(22), 21, 21, 3),
        ("partial", "missing_symbol", day(1), day(1), 1, 0, 0),
    ]


def test_publish_log_counts_raw_rows_per_scope(spark, warehouse):
    warehouse.raw.overwrite(
        make_df(spark, "raw_bars", [*make_bar_series("A", [1.0] * 40), bar("B", 2)])
    )
    runs = [
        run(1, ["A", "B"], 1, 3),
        run(2, ["A"], 30, 99),
        run(3, ["C"], 1, 9),
        run(4, ["A"], 9, 1),
    ]
    publish_runs(warehouse, make_df(spark, "load_runs", runs))
    assert dict(
        warehouse.publish_log.read().select("run_id", "raw_rows").collect()
    ) == {1: 4, 2: 11, 3: 0}


def test_read_rules_has_no_row_limit(spark):
    rules = [(rule_id, "suite", "not_null", "symbol") for rule_id in range(10_001)]
    assert len(read_rules(make_df(spark, "audit_rules", rules))) == len(rules)
