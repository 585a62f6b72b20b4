"""Tests that suffix-array contamination search matches a join on all word n-grams."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barforge.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    build_suffix_array,
)
from barforge.llm.queries import benchmark_overlap, read_table
from barforge.sources.inputs import input_path
from barforge.statements import load_statement
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents

ITEMS_SCHEMA = "item_id string, text string"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_first_sentinel(tokens):
    tokens = [*tokens, 0]
    suffix_array = build_suffix_array(np.array(tokens))
    suffixes = [tokens[start : tokens.index(0, start) + 1] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(tokens))) and suffixes == sorted(
        suffixes
    )


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(input_path(corpus_dir, table_name)).create_view(
                table_name
            )
        expected = (
            connection.sql(load_statement("benchmark_overlap"))
            .to_arrow_table()
            .to_pylist()
        )
    assert 2 < sum(row["contaminated"] for row in expected) < len(expected) / 2
    assert_same_rows(benchmark_overlap(spark, corpus_dir), expected)


def test_results_are_independent_of_benchmark_block_size(spark, docs, corpus_dir):
    benchmark = read_table(spark, corpus_dir, "benchmark")
    assert_same_rows(
        find_contamination(docs, benchmark, block_bytes=4000),
        find_contamination(docs, benchmark),
    )


def test_matches_report_offsets_and_do_not_cross_text_boundaries(spark):
    benchmark = spark.createDataFrame(
        [("q", "a b c d e f"), ("r", "E-F g"), ("s", "z")], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        ["x A b, c d x d e f g", "a b", "c d", "z z", "z z"],
        [0, 1, 2, None, None],
    )
    actual = find_contamination(docs, benchmark, window=3).collect()
    assert sorted(actual, key=str) == [
        (0, 10, [(1, 5, "q"), (6, 9, "q"), (7, 10, "r")], 8, 4),
        (1, 2, [], 0, 0),
        (2, 2, [], 0, 0),
        (None, 2, [(0, 2, "s")], 2, 1),
    ]
    assert sorted(remove_contaminated(docs, benchmark, window=3).collect()) == [
        (1, "a b"),
        (2, "c d"),
    ]


@pytest.mark.parametrize("block_bytes", [8, 1000])
def test_filters_rows_by_text_and_skips_join_for_single_block(spark, block_bytes):
    benchmark = spark.createDataFrame(
        [(name, f"{name} {name}") for name in "abcdef"], ITEMS_SCHEMA
    )
    docs = documents(
        spark,
        [*[f"x {name} {name}" for name in "abcdef"], "a b", None],
        [1, 2, 3, 4, 5, None, 1, None],
    )
    clean_df = remove_contaminated(
        docs.selectExpr("*", "0 AS text_hash"), benchmark, block_bytes=block_bytes
    )
    assert sorted(clean_df.collect(), key=str) == [(1, "a b", 0), (None, None, 0)]
    assert ("Join" in clean_df._jdf.queryExecution().optimizedPlan().toString()) == (
        block_bytes == 8
    )


def test_handles_empty_tables(spark):
    benchmark = spark.createDataFrame([("q", "a b")], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert find_contamination(
        documents(spark, ["a b"]), benchmark.limit(0)
    ).collect() == [(0, 2, [], 0, 0)]
