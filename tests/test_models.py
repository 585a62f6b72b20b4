"""Tests for the data models: hand-calculated values, catalog registration and incremental updates."""

import math
from itertools import count

import pytest

from barforge.models.assertions import NON_NEGATIVE_VOLATILITY, check_models
from barforge.models.layers import metrics, snapshot
from barforge.operators.scopes import Scope
from barforge.plans.refresh import Refresh, build_models, update_snapshot
from barforge.plans.replace import publish_scope
from barforge.plans.warehouse import Warehouse, generate_warehouse_name
from barforge.quality.audit import get_violating_rows
from barforge.sources.catalog import register_table
from tests.builders import (
    bar,
    get_closes_by_key,
    day,
    make_df,
    timestamp_at_hour,
    make_bar_series,
)
from tests.comparing import assert_same_rows, records

RISING_CLOSES = [float(close) for close in range(1, 21)]


def test_metrics_match_hand_calculated_values(spark):
    bars = [
        *make_bar_series("rising", RISING_CLOSES),
        *make_bar_series("gap", RISING_CLOSES[:10]),
        *make_bar_series("gap", RISING_CLOSES[10:], first=60),
        *make_bar_series("short", RISING_CLOSES[:19]),
        *make_bar_series("flat", [0.1] * 20),
        *make_bar_series("jump", [10.0] * 19 + [30.0]),
        *make_bar_series("hole", [None, *RISING_CLOSES[1:]]),
        *make_bar_series("void", [math.nan] * 20),
    ]
    actual = {
        row["symbol"]: (row["sma_20"], row["volatility"], row["percent_b"])
        for row in records(metrics(make_df(spark, "published_bars", reversed(bars))))
    }
    assert actual.keys() == {"rising", "gap", "flat", "jump", "hole", "void"}
    assert (
        actual["rising"] == actual["gap"] == pytest.approx((10.5, 5.766281, 0.911877))
    )
    assert actual["flat"] == (pytest.approx(0.1), 0.0, None)
    assert actual["jump"] == pytest.approx((11, math.sqrt(19), 1.589725))
    assert actual["hole"][:2] == pytest.approx((11, math.sqrt(30)))
    assert actual["void"] == (None, None, None)


def test_daily_range_and_return_match_hand_calculated_values(spark):
    open_prices = [100.0, 0.0, -1.0, None]
    bars = [
        bar("A", n, 105.0, open_price=price, high_price=110.0, low_price=95.0)
        for n, price in enumerate(open_prices)
    ]
    rows = (
        snapshot(make_df(spark, "published_bars", bars)).orderBy("trade_date").collect()
    )
    assert [row.daily_return_pct for row in rows] == [5, None, None, None]
    assert {(row.daily_range, row.sma_20) for row in rows} == {(15, None)}


def test_catalog_reflects_rebuilds_in_three_namespaces(spark, warehouse):
    warehouse.published.overwrite(
        make_df(spark, "published_bars", make_bar_series("A", RISING_CLOSES * 2))
    )
    table_names = build_models(warehouse)
    assert len({name.partition(".")[0] for name in table_names.values()}) == 3
    assert [spark.table(name).count() for name in table_names.values()] == [40, 21, 40]

    # Drop the January partition, update February and add March.
    warehouse.published.overwrite(
        make_df(spark, "published_bars", make_bar_series("A", RISING_CLOSES, first=50))
    )
    assert build_models(warehouse) == table_names
    assert [spark.table(name).count() for name in table_names.values()] == [20, 1, 20]


def test_both_views_reflect_publish_without_model_rebuild(spark, tmp_path):
    make_df(spark, "published_bars", make_bar_series("A", RISING_CLOSES)).write.parquet(
        initial_path := str(tmp_path / "initial")
    )
    warehouse = Warehouse(
        spark,
        str(tmp_path / "market"),
        generate_warehouse_name(),
        initial_published=initial_path,
        symbol_buckets=4,
    )
    table_names = build_models(warehouse)
    warehouse.raw.overwrite(
        make_df(spark, "raw_bars", [bar("A", 21, 99.0), bar("B", 21, 98.0)])
    )
    publish_scope(warehouse, Scope(day(21), day(21)))
    assert get_closes_by_key(
        spark.table(table_names["staging"]).filter("close_price > 20")
    ) == {("A", 21): 99.0, ("B", 21): 98.0}
    assert get_closes_by_key(spark.table(table_names["metrics"])) == {
        ("A", 20): 20.0,
        ("A", 21): 99.0,
    }


def test_mart_registration_is_atomic_when_any_catalog_statement_fails(
    spark, warehouse, monkeypatch
):
    def write_snapshot(close):
        bars_df = make_df(
            spark, "published_bars", [bar("A", day_no, close) for day_no in (1, 40, 70)]
        )
        warehouse.snapshot.overwrite(snapshot(bars_df))

    mart_name = build_models(warehouse)["snapshot"]
    original_sql = spark.sql
    observed_closes = []
    write_snapshot(1.0)
    register_table(mart_name, warehouse.snapshot)
    write_snapshot(2.0)
    for allowed_calls in range(5):
        call_counter = count()
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                spark,
                "sql",
                lambda statement: (
                    original_sql(statement)
                    if next(call_counter) < allowed_calls
                    else 1 / 0
                ),
            )
            register_table(mart_name, warehouse.snapshot)
        observed_closes.append(list(get_closes_by_key(spark.table(mart_name)).values()))
    assert observed_closes == [[1.0] * 3] * 3 + [[2.0] * 3] * 2


def test_distant_corrections_read_only_required_partitions(
    spark, warehouse, monkeypatch
):
    published = warehouse.published
    folders_read = set()
    published.overwrite(
        make_df(spark, "published_bars", make_bar_series("A", RISING_CLOSES * 18))
    )
    build_models(warehouse, Refresh.INCREMENTAL)
    published.upsert(
        make_df(spark, "published_bars", [bar("A", 65, 99.0), bar("A", 300, 98.0)])
    )
    with monkeypatch.context() as patch:
        original_load = published._load
        patch.setattr(
            published,
            "_load",
            lambda folders: folders_read.update(folders) or original_load(folders),
        )
        build_models(warehouse, Refresh.INCREMENTAL)
    assert {folder.split("-")[-2] for folder in folders_read} == {
        "02",
        "03",
        "04",
        "09",
        "10",
        "11",
    }
    assert warehouse.snapshot.partitions_written_since(1) == {
        "2024-03-01",
        "2024-10-01",
        "2024-11-01",
    }
    assert_same_rows(warehouse.snapshot.read(), snapshot(published.read()))


def test_snapshot_update_spans_long_gaps_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    surrounding_bars = [
        *make_bar_series("A", RISING_CLOSES * 2),
        *make_bar_series("A", RISING_CLOSES * 3, first=300),
    ]
    warmup_bars = [
        *make_bar_series("B", RISING_CLOSES[:18]),
        *make_bar_series("B", RISING_CLOSES[:3], first=300),
    ]
    warehouse.published.overwrite(
        make_df(
            spark,
            "published_bars",
            [*surrounding_bars, *warmup_bars, bar("A", 150), bar("B", 151)],
        )
    )
    warehouse.raw.overwrite(
        make_df(
            spark, "raw_bars", [bar("A", 151, 99.0), bar("A", 152, 7.0), bar("C", 150)]
        )
    )
    build_models(warehouse)
    folders_before = warehouse.snapshot.current().folders

    scope = Scope(day(150), day(152))
    publish_scope(warehouse, scope, timestamp_at_hour(0))
    for _ in range(2):
        update_snapshot(warehouse, scope)
        assert_same_rows(
            warehouse.snapshot.read(), snapshot(warehouse.published.read())
        )
    folders_after = warehouse.snapshot.current().folders
    assert {
        month
        for month in folders_after
        if folders_after[month] != folders_before[month]
    } == {"2024-05-01", "2024-10-01", "2024-11-01"}


def test_incremental_refresh_detects_published_changes(spark, warehouse):
    warehouse.published.overwrite(
        make_df(
            spark,
            "published_bars",
            [*make_bar_series("A", RISING_CLOSES * 6), bar("GONE", 130)],
        )
    )
    build_models(warehouse, Refresh.INCREMENTAL)
    january_folder = warehouse.snapshot.current().folders["2024-01-01"]

    # One write corrects the last day of February, and another empties the May partition.
    warehouse.published.upsert(make_df(spark, "published_bars", [bar("A", 60, 99.0)]))
    publish_scope(warehouse, Scope(day(130), day(130)))
    mart_name = build_models(warehouse, Refresh.INCREMENTAL)["snapshot"]
    assert_same_rows(
        spark.table(mart_name).drop("trade_month"), snapshot(warehouse.published.read())
    )
    assert warehouse.snapshot.current().folders["2024-01-01"] == january_folder


def test_each_model_check_type_detects_violations(spark):
    schema = "symbol string, trade_date date, close_price double, volatility double, sma_20 double"
    invalid_df = make_df(
        spark,
        schema,
        [("A", day(1), None, -1.0, 1.0)] * 3 + [(None, day(1), 1.0, 1.0, 1.0)] * 2,
    )
    report = records(check_models({"metrics": invalid_df}))
    assert {
        (row["test_name"], row["target"]): row["failures"]
        for row in report
        if not row["success"]
    } == {
        ("not_null", "symbol"): 2,
        ("not_null", "close_price"): 3,
        ("not_null", "upper_band"): None,
        ("not_null", "lower_band"): None,
        ("unique", "series_key"): 1,
        ("non_negative", "volatility"): 3,
    }
    assert [
        row.volatility
        for row in get_violating_rows(invalid_df, NON_NEGATIVE_VOLATILITY).collect()
    ] == [-1.0] * 3
