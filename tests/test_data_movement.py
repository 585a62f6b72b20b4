"""Test that jobs minimize shuffles of bars and never broadcast based on size estimates alone."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from barforge.monitoring.run_events import RunRecorder
from barforge.operators import scopes
from barforge.operators.batches import build_batch_bars
from barforge.operators.runs import resolve_runs, build_run_windows
from barforge.plans.load import LoadJob, get_published_runs
from barforge.registry import discover_queries
from barforge.sources import constraints
from barforge.sources.inputs import read_inputs
from tests.builders import bar, get_closes_by_key, make_delivery, make_df, run

QUERIES = discover_queries()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def get_exchange_columns(plan, node_name):
    """Return the output column names of each ``node_name`` exchange in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_exchange_columns(plan.initialPlan(), node_name)
    children = plan.children()
    child_columns = [
        columns
        for i in range(children.size())
        for columns in get_exchange_columns(children.apply(i), node_name)
    ]
    return (
        [set(re.findall(r"(\w+)#", plan.output().toString())), *child_columns]
        if plan.nodeName() == node_name
        else child_columns
    )


@pytest.fixture
def moved(monkeypatch):
    """Return a function that applies ``get_exchange_columns`` to every Parquet write since its previous call."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def pop_exchange_columns(node_name):
        exchange_columns = [
            columns
            for plan in plans
            for columns in get_exchange_columns(plan, node_name)
        ]
        plans.clear()
        return exchange_columns

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return pop_exchange_columns


def test_upsert_does_not_broadcast_keys(spark, warehouse, moved):
    warehouse.raw.overwrite(make_df(spark, "raw_bars", [bar("A", 1), bar("A", 2)]))
    warehouse.raw.upsert(make_df(spark, "raw_bars", [bar("A", 2, 20.0)]))
    assert moved("BroadcastExchange") == []
    assert get_closes_by_key(warehouse.raw.read()) == {("A", 1): 10.0, ("A", 2): 20.0}


def test_count_scope_does_not_broadcast_windows(spark, data_dir):
    plan = get_physical_plan(QUERIES["count_scope"](spark, data_dir))
    assert not [
        columns
        for columns in get_exchange_columns(plan, "BroadcastExchange")
        if "symbol" in columns
    ]


def test_audit_run_scopes_does_not_broadcast_windows(spark, data_dir, moved):
    QUERIES["audit_run_scopes"](spark, data_dir)
    assert not [columns for columns in moved("BroadcastExchange") if "month" in columns]


def load(spark, warehouse, run_id, start_day, end_day, days):
    deliveries_df = make_df(
        spark,
        "vendor_bars",
        [make_delivery(day_number, run_id, "A", day_number) for day_number in days],
    )
    LoadJob(
        warehouse,
        make_df(spark, "load_runs", [run(run_id, ["A"], start_day, end_day)]),
        deliveries_df,
    ).run()


@pytest.fixture
def no_automatic_broadcasts(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, -1)
    yield
    spark.conf.unset(config_key)


def test_batches_are_reshuffled_only_for_table_writes(
    spark, warehouse, moved, no_automatic_broadcasts
):
    load(spark, warehouse, 1, 31, 97, [30, 31, 32, 96, 98])
    assert (
        len([columns for columns in moved("Exchange") if "close_price" in columns]) == 2
    )
    assert set(get_closes_by_key(warehouse.published.read())) == {
        ("A", 31),
        ("A", 32),
        ("A", 96),
    }
    assert not spark.catalog.listTables(pattern="scratch_*")


@pytest.mark.parametrize("bound, broadcasts", [(1, 2), (0, 0)])
def test_replaced_days_are_broadcast_only_within_row_threshold(
    spark, warehouse, moved, no_automatic_broadcasts, monkeypatch, bound, broadcasts
):
    monkeypatch.setattr(scopes, "BROADCAST_ROWS", bound)
    existing_bars = [
        bar("A", 1),
        bar("A", 31),
        bar("A", 40),
        bar("A", 70),
        bar("B", 31),
    ]
    warehouse.raw.overwrite(make_df(spark, "raw_bars", existing_bars))
    warehouse.published.overwrite(make_df(spark, "published_bars", existing_bars))
    load(spark, warehouse, 1, 2, 69, [3])
    assert (
        moved("BroadcastExchange") == [{"covered_symbol", "covered_days"}] * broadcasts
    )
    for table in (warehouse.raw, warehouse.published):
        assert get_closes_by_key(table.read()) == {
            ("A", 1): 10.0,
            ("A", 3): 20.0,
            ("A", 70): 10.0,
            ("B", 31): 10.0,
        }


def test_publishing_runs_does_not_broadcast_windows(spark, data_dir, moved):
    QUERIES["publish_symbol_windows"](spark, data_dir)
    assert not [columns for columns in moved("BroadcastExchange") if "month" in columns]


def test_successive_loads_broadcast_only_replaced_days(spark, warehouse, moved):
    load(spark, warehouse, 2, 1, 2, [1, 2])
    load(spark, warehouse, 1, 2, 3, [3])
    assert {column for columns in moved("BroadcastExchange") for column in columns} <= {
        "covered_symbol",
        "covered_days",
    }
    assert set(get_closes_by_key(warehouse.published.read())) == {
        ("A", 1),
        ("A", 2),
        ("A", 3),
    }


def test_retained_rows_are_not_shuffled_until_files_need_compaction(
    spark, warehouse, moved
):
    table, file_counts = warehouse.raw, []
    table.overwrite(make_df(spark, "raw_bars", [bar("A", 1), bar("B", 1)]))
    moved("Exchange")
    table.rewrite(
        table.read(),
        lambda existing_df: existing_df.filter("symbol = 'A'"),
        added=table.empty(),
    )
    assert moved("Exchange") == []

    for day_number in range(2, 10):
        new_df = make_df(spark, "raw_bars", [bar("A", day_number)])
        table.rewrite(new_df, lambda existing_df: existing_df, added=new_df)
        file_counts.append(len(table.read().inputFiles()))
    assert max(file_counts) <= 8
    assert set(get_closes_by_key(table.read())) == {
        ("A", day_number) for day_number in range(1, 10)
    }


def test_stored_tables_are_compressed_with_zstd(spark, warehouse):
    warehouse.raw.overwrite(make_df(spark, "raw_bars", [bar("A", 1)]))
    (file_path,) = warehouse.raw.read().inputFiles()
    assert file_path.endswith(".zstd.parquet")


def test_lineage_propagates_runs_without_broadcasting_events(spark, warehouse, moved):
    load(spark, warehouse, 1, 1, 1, [1])
    moved("BroadcastExchange")
    runs_df = get_published_runs(warehouse)
    for stage, get_stage_runs in {
        "publish": lambda: runs_df,
        "build_models": warehouse.run_log.empty,
    }.items():
        with RunRecorder(
            warehouse.run_events, get_stage_runs, runs_df
        ) as recorder, recorder.stage(stage):
            pass
    assert moved("BroadcastExchange") == []
    assert (
        warehouse.run_events.read()
        .filter("stage = 'build_models' AND run_id = 1")
        .count()
        == 2
    )


def test_backfill_shuffles_bars_only_for_comparison(
    spark, data_dir, no_automatic_broadcasts
):
    shuffles = get_exchange_columns(
        get_physical_plan(QUERIES["backfill_corrections"](spark, data_dir)), "Exchange"
    )
    assert (
        len(
            [
                columns
                for columns in shuffles
                if "trade_date" in columns and "change_type" not in columns
            ]
        )
        == 2
    )


def test_deliveries_are_shuffled_once_for_merge_and_run_join(
    spark, data_dir, no_automatic_broadcasts
):
    load_runs, vendor_bars = read_inputs(spark, data_dir, "load_runs", "vendor_bars")
    for buckets in (None, 3):
        plan = get_physical_plan(
            build_batch_bars(
                build_run_windows(resolve_runs(load_runs)), vendor_bars, buckets
            )
        )
        assert (
            len(
                [
                    columns
                    for columns in get_exchange_columns(plan, "Exchange")
                    if "close_price" in columns
                ]
            )
            == 1
        )


def test_valid_bars_pass_constraints_without_grouping_by_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.delattr(constraints, "constraint_violations")
    warehouse.raw.overwrite(
        make_df(
            spark, "raw_bars", [bar("A", day_number) for day_number in range(1, 33)]
        )
    )
    assert warehouse.raw.read().count() == 32
