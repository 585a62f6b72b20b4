"""Check that a scoped overwrite rewrites only changed partitions, regardless of window size."""

from barforge.operators.batches import prefilter_by_runs
from barforge.operators.scopes import Scope
from barforge.plans.load import LoadJob
from barforge.plans.replace import publish_scope
from barforge.plans.warehouse import Warehouse
from tests.builders import bar, get_closes_by_key, day, make_delivery, make_df, run

INITIAL_BARS = [
    bar(f"S{symbol}", day_number) for symbol in range(20) for day_number in (1, 40, 70)
]


def test_long_windows_rewrite_only_changed_buckets(spark, tmp_path):
    Warehouse(spark, str(tmp_path), symbol_buckets=4).raw.overwrite(
        make_df(spark, "raw_bars", INITIAL_BARS)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert len(warehouse.raw.current().folders) == 12

    def backfill(run_id, symbol, deliveries):
        runs = make_df(spark, "load_runs", [run(run_id, [symbol], -3000, 50)])
        LoadJob(warehouse, runs, make_df(spark, "vendor_bars", deliveries)).write()
        return sorted(
            partition.split("_")
            for partition in warehouse.raw.partitions_written_since(1)
        )

    assert backfill(1, "UNKNOWN", []) == []
    months, buckets = zip(*backfill(2, "S3", [make_delivery(1, 2, "S3", -10)]))
    assert (
        months == ("2023-12-01", "2024-01-01", "2024-02-01") and len(set(buckets)) == 1
    )

    expected = get_closes_by_key(make_df(spark, "raw_bars", INITIAL_BARS)) | {
        ("S3", -10): 20.0
    }
    del expected["S3", 1], expected["S3", 40]
    assert publish_scope(warehouse, Scope(day(-3000), day(99))) == len(expected)
    assert get_closes_by_key(warehouse.published.read()) == expected
    publish_scope(warehouse, Scope(day(-3000), day(99), ["UNKNOWN"]))
    assert warehouse.published.current().number == 1


def test_prefilter_by_runs_keeps_only_matching_deliveries(spark):
    selected_ids = [-65, -1, 0, 63, 64, 1 << 40]
    other_ids = [-64, 1, 31, 127, None]
    deliveries = make_df(
        spark, "run_id bigint", [(run_id,) for run_id in selected_ids + other_ids]
    )
    runs = make_df(spark, "run_id bigint", [(run_id,) for run_id in selected_ids])
    assert (
        sorted(row.run_id for row in prefilter_by_runs(deliveries, runs).collect())
        == selected_ids
    )
