"""Test sketches, samples and recursive indicators against exact values computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barforge.analytics.queries import approx_return_quantiles, smoothed_indicators
from barforge.learning.faults import draw_review_sample
from barforge.learning.queries import review_sample
from barforge.monitoring.queries import approx_distinct_bars
from barforge.sources.inputs import read_input
from barforge.statements import load_statement
from tests import brute_force
from tests.builders import get_closes_by_key, make_df, make_bar_series
from tests.comparing import assert_same_rows, read_input_records, records, run_sql


def test_smoothed_indicators_match_recursive_reference(spark, data_dir):
    expected = brute_force.compute_smoothed_bars(
        read_input_records(data_dir, "published_bars")
    )
    assert_same_rows(smoothed_indicators(spark, data_dir), expected)


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"SELECT * FROM ({load_statement('daily_return_pct')}) JOIN instruments USING (symbol) ORDER BY daily_return_pct"
    returns_by_commodity = defaultdict(list)
    for row in run_sql(data_dir, sql):
        if row["daily_return_pct"] is not None:
            returns_by_commodity[row["commodity"]].append(row["daily_return_pct"])
    estimates = records(approx_return_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(returns_by_commodity)
    for row in estimates:
        values = returns_by_commodity[row["commodity"]]
        rank = len(values) * row["pct"] / 100
        rank_error = len(values) / 1000 + 1
        min_rank = max(math.floor(rank - rank_error), 1)
        max_rank = min(math.ceil(rank + rank_error), len(values))
        assert row["bars"] == len(values)
        assert values[min_rank - 1] <= row["return_pct"] <= values[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_week = defaultdict(set)
    for row in run_sql(data_dir, load_statement("keyed_deliveries")):
        fetch_date = row["fetched_at"].date()
        keys_by_week[fetch_date - timedelta(days=fetch_date.weekday())].add(
            (row["symbol"], row["trade_date"])
        )
    estimates = approx_distinct_bars(spark, data_dir).orderBy("week_start").collect()
    assert [row.week_start for row in estimates] == sorted(keys_by_week)
    seen_keys = set()
    for week, *approx_counts in estimates:
        seen_keys |= keys_by_week[week]
        exact_counts = [
            len(keys_by_week[week]),
            len(seen_keys),
            len({symbol for symbol, _ in keys_by_week[week]}),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_review_sample_has_exact_stratum_sizes_and_is_independent_of_row_order(
    spark, data_dir
):
    stratum_sizes = Counter(
        row["symbol"] for row in read_input_records(data_dir, "raw_bars")
    )
    sample = records(review_sample(spark, data_dir))
    assert Counter(row["symbol"] for row in sample) == {
        symbol: math.ceil(size / 50) for symbol, size in stratum_sizes.items()
    }
    assert sum(row["weight"] for row in sample) == pytest.approx(stratum_sizes.total())
    assert_same_rows(
        draw_review_sample(
            read_input(spark, data_dir, "raw_bars").repartition(3, F.rand(1))
        ),
        sample,
    )


def test_review_sample_is_uniform_across_dates(spark):
    raw_df = make_df(
        spark,
        "raw_bars",
        [row for i in range(400) for row in make_bar_series(f"S{i}", [1.0] * 10)],
    )
    counts_by_day = Counter(
        day_number for _, day_number in get_closes_by_key(draw_review_sample(raw_df))
    )
    assert (
        len(counts_by_day) == 10
        and 20 < min(counts_by_day.values()) <= max(counts_by_day.values()) < 60
    )
