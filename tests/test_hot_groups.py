"""Tests that skew-handling strategies for large groups match the results of unsplit computation."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from barforge.analytics.correlation import (
    group_correlated_series,
    compute_product_correlations,
    assign_series_to_tiles,
)
from barforge.monitoring.lineage import build_version_lineage
from barforge.operators.distributions import describe
from barforge.operators.graphs import connected_components
from barforge.operators.revisions import build_bar_versions
from barforge.operators.skew import (
    assign_range_slices,
    salted_left_join,
    with_preceding_max,
    with_global_row_number,
)
from barforge.sources.inputs import read_input, read_inputs
from barforge.statements import load_statement
from tests.builders import make_df, make_bar_series
from tests.comparing import assert_same_rows, records, run_sql


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that even small groups span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def shuffled_joins(spark, many_slices):
    """Disable automatic broadcast joins."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, -1)
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize("hot_deliveries", [0, 100])
def test_sliced_bar_versions_match_reference_sql(
    spark, data_dir, many_slices, hot_deliveries
):
    versions_df = build_bar_versions(
        read_input(spark, data_dir, "vendor_bars"), hot_deliveries
    )
    assert_same_rows(
        versions_df, run_sql(data_dir, load_statement("bar_revision_history"))
    )


def test_dataset_versions_are_numbered_across_slices(spark, data_dir, many_slices):
    lineage_df = build_version_lineage(read_input(spark, data_dir, "task_events"))
    assert_same_rows(
        lineage_df, run_sql(data_dir, load_statement("backfill_dataset_lineage"))
    )


def test_salted_join_distributes_hot_and_null_keys_and_preserves_rows(
    spark, shuffled_joins
):
    join_keys = ["hot"] * 400 + [None] * 400 + [f"rare{i}" for i in range(200)]
    skewed_df = make_df(spark, "turn int, name string", enumerate(join_keys))
    lookup_df = make_df(
        spark, "name string, value int", [("hot", 1), ("rare7", 2), ("unused", 3)]
    )
    joined_df = salted_left_join(skewed_df, lookup_df, "name", F.col("turn"))
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "name", "left"))
    partitioned_rows = joined_df.select(
        "name", "value", F.spark_partition_id().alias("task")
    ).collect()
    assert all(
        len({row.task for row in partitioned_rows if row.name == key}) > 1
        for key in ("hot", None)
    )


def test_preceding_max_and_global_row_number_are_correct_across_slices(
    spark, many_slices
):
    values = Random(1).sample(range(1000), 200)
    df = make_df(
        spark,
        "name string, turn int, value int",
        [("hot", *pair) for pair in enumerate(values)],
    )
    sliced_df = assign_range_slices(df, ["name"], ["turn"])
    rows = (
        with_preceding_max(sliced_df, ["name"], ["turn"], {"highest": F.col("value")})
        .orderBy("turn")
        .collect()
    )
    assert len({row.slice for row in rows}) > 1
    assert [row.highest for row in rows] == [
        max(values[:i], default=None) for i in range(200)
    ]

    ranked_df = with_global_row_number(df, [F.desc("value")]).select("place", "value")
    assert dict(ranked_df.collect()) == dict(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_medians_are_exact_with_low_sketch_accuracy(spark):
    rng = Random(2)
    sizes = (1, 2, 3, 4, 700, 2001, 3000)
    groups = {
        size: [round(rng.expovariate(1), size % 7) for _ in range(size)]
        for size in sizes
    }
    df = make_df(
        spark,
        "size int, value double",
        [(size, value) for size in groups for value in [*groups[size], None]],
    )
    stats = records(describe(df.repartition(5), ["size"], accuracy=20))
    assert {
        row["size"]: (row["median_value"], row["distinct_count"]) for row in stats
    } == {
        size: (statistics.median(values), len(set(values)))
        for size, values in groups.items()
    }


def test_correlations_with_small_tiles_match_reference_sql(spark, data_dir):
    input_dfs = read_inputs(spark, data_dir, "published_bars", "instruments")
    expected_pairs, expected_groups = (
        run_sql(data_dir, load_statement(name))
        for name in ("contract_correlations", "comovement_groups")
    )
    assert_same_rows(
        compute_product_correlations(*input_dfs, block_series=2), expected_pairs
    )
    assert_same_rows(
        group_correlated_series(*input_dfs, block_series=2), expected_groups
    )


def test_tiling_excludes_series_with_insufficient_date_overlap(spark):
    start_days = {"early": 0, "overlapping": 41, "one day short": 82, "late": 500}
    rows = [
        (symbol, "c", list(range(start, start + 101 - (start == 41))))
        for symbol, start in start_days.items()
    ]
    tiles_df = assign_series_to_tiles(
        make_df(spark, "symbol string, commodity string, days array<int>", rows),
        "commodity",
        60,
        1,
    )
    assert sorted(row.symbol for row in tiles_df.collect()) == ["early", "overlapping"]


def test_identical_series_form_one_group_and_constant_returns_have_null_correlation(
    spark,
):
    closes = [100 + Random(seed).random() for seed in range(70)]
    identical_bars = [
        row for i in range(30) for row in make_bar_series(f"copy {i:02}", closes)
    ]
    bars_df = make_df(
        spark,
        "published_bars",
        [*identical_bars, *make_bar_series("doubling", [2.0**i for i in range(70)])],
    )
    instruments_df = bars_df.selectExpr(
        "symbol", "'c' commodity", "'p' product", "date(NULL) expiry_date"
    ).distinct()

    groups_df = group_correlated_series(bars_df, instruments_df, block_series=4).select(
        "group_symbol", "group_size", "links"
    )
    assert set(groups_df.collect()) == {("copy 00", 30, 29), ("doubling", 1, 0)}
    doubling_pairs_df = compute_product_correlations(
        bars_df, instruments_df, block_series=8
    ).filter("symbol_b = 'doubling'")
    assert [row.correlation for row in doubling_pairs_df.collect()] == [None] * 30


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 150)],
        (200, 200),
    ]
    components_df = connected_components(make_df(spark, "parent int, child int", edges))
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 151)
    ]
