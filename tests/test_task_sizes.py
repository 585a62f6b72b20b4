"""Check that per-task sort and memory sizes stay bounded as the number of bars and runs grows."""

from random import Random

import pytest

from barforge.operators import scopes
from barforge.operators.runs import resolve_runs
from barforge.plans.audits import run_scope_audits
from barforge.plans.warehouse import create_scratch_warehouse
from barforge.quality import run_audits
from barforge.quality.run_audits import audit_stored_scopes, count_scope_rows
from tests.builders import bar, day, make_df, run
from tests.test_data_movement import get_exchange_columns, get_physical_plan


def test_count_scope_rows_aggregates_by_month_before_shuffle(spark):
    raw = make_df(
        spark,
        "raw_bars",
        [bar(symbol, day_number) for symbol in "AB" for day_number in range(1, 70)],
    )
    runs = make_df(
        spark,
        "load_runs",
        [run(1, ["A", "B"], 31, 61), run(2, ["A"], -400, 400), run(3, ["C"], 1, 9)],
    )
    counts = count_scope_rows(resolve_runs(runs), raw)
    assert not [
        columns
        for columns in get_exchange_columns(get_physical_plan(counts), "Exchange")
        if "trade_date" in columns
    ]
    assert dict(counts.select("run_id", "raw_rows").collect()) == {1: 62, 2: 69, 3: 0}


def test_long_window_is_split_only_into_months_within_table_range(spark, monkeypatch):
    captured_masks = []

    def spy_month_pieces(windows):
        captured_masks.append(scopes.month_pieces(windows))
        return captured_masks[-1]

    monkeypatch.setattr(run_audits, "month_pieces", spy_month_pieces)
    runs = resolve_runs(
        make_df(spark, "load_runs", [run(1, ["A"], -3650, 3650), run(2, ["A"], 61, 99)])
    )
    raw = make_df(spark, "raw_bars", [bar("A", 1), bar("A", 60)])
    assert dict(count_scope_rows(runs, raw).select("run_id", "raw_rows").collect()) == {
        1: 2,
        2: 0,
    }
    assert [masks.count() for masks in captured_masks] == [2]
    assert dict(
        count_scope_rows(runs, raw.limit(0)).select("run_id", "raw_rows").collect()
    ) == {1: 0, 2: 0}


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_scope_audit_counts_are_exact_with_and_without_duplicate_keys(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scopes, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(4)
    keys = [(symbol, day_number) for symbol in "AB" for day_number in range(1, 100)]
    keys += [("A", 31), ("A", 31), ("B", 40), (None, 5), (None, 5)]
    bars = [bar(*key, rng.choice([10.0, None])) for key in keys]
    windows = [
        (rng.choice(["A", "B", "AB"]), *sorted(rng.sample(range(-5, 110), 2)))
        for _ in range(30)
    ]
    expected = {}
    for run_id, (symbols, start, end) in enumerate(windows):
        rows = [
            row
            for row in bars
            if row["symbol"] in list(symbols)
            and day(start) <= row["trade_date"] <= day(end)
        ]
        scope_keys = [(row["symbol"], row["trade_date"]) for row in rows]
        expected[run_id, "close_not_null"] = len(rows), sum(
            row["close_price"] is None for row in rows
        )
        expected[run_id, "key_unique"] = len(rows), sum(
            scope_keys.count(key) > 1 for key in scope_keys
        )
        expected[run_id, "symbol_in_set"] = len(rows), sum(
            row["symbol"] == "B" for row in rows
        )

    runs = [
        run(run_id, list(symbols), start, end)
        for run_id, (symbols, start, end) in enumerate(windows)
    ]
    report = audit_stored_scopes(
        resolve_runs(make_df(spark, "load_runs", runs)),
        make_df(spark, "raw_bars", [*bars, bar("A", 1, trade_date=None)]),
        make_df(spark, "instruments", [("A",)]),
    )
    actual = {
        (row.run_id, row.rule_name): (row.row_count, row.unexpected_count)
        for row in report.collect()
    }
    assert {key: actual[key] for key in expected} == expected


def test_intersect_masks_with_bars_uses_one_shuffle_and_no_sort(spark):
    keys = [("A", 1), ("A", 3), ("A", 31), ("A", 50), ("B", 3), (None, 3)]
    bars = make_df(spark, "published_bars", [bar(*key) for key in keys])
    windows = [
        ("A", day(2), day(5)),
        ("A", day(3), day(40)),
        ("C", day(1), day(9)),
        (None, day(1), day(9)),
    ]
    masks = scopes.month_pieces(
        make_df(spark, "symbol string, start_date date, end_date date", windows)
    )
    matched_masks = scopes.intersect_masks_with_bars(bars, masks)
    plan = get_physical_plan(matched_masks)
    assert (
        len(get_exchange_columns(plan, "Exchange")),
        get_exchange_columns(plan, "Sort"),
    ) == (1, [])
    assert matched_masks.collect() == [("A", day(1), 1 << 3 | 1 << 31)]


def test_monthly_audit_results_are_sorted_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        "barforge.plans.warehouse.VERDICTS_PER_TASK", 100, raising=False
    )
    warehouse = create_scratch_warehouse(spark)
    instruments = make_df(spark, "instruments", [("A",)])
    warehouse.raw.overwrite(make_df(spark, "raw_bars", [bar("A", 1), bar("A", 2)]))
    # The second audit covers a single run but rewrites the entire month partition.
    for runs in (
        [run(run_id, ["A"], 1, 2) for run_id in range(40)],
        [run(0, ["A"], 1, 1)],
    ):
        run_scope_audits(warehouse, make_df(spark, "load_runs", runs), instruments)
        rows_per_file = [
            count
            for _, count in warehouse.run_audits.read()
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        ]
        assert sum(rows_per_file) == 400
        assert max(rows_per_file) <= 150
    assert dict(warehouse.run_audits.read().groupBy("row_count").count().collect()) == {
        2: 390,
        1: 10,
    }
