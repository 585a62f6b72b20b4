"""Tests for stored tables: partition rewrites, constraints, and failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barforge.runtime import (
    materialize,
    materialize_with_count,
    get_scratch_root,
    tidy_scratch,
)
from barforge.schemas import BAR_KEY, RAW_SCHEMA
from barforge.sources.constraints import ConstraintError
from barforge.sources.tables import BY_TRADE_MONTH, StoredTable
from tests.builders import bar, get_closes_by_key, make_df

INITIAL_CLOSES = {("A", 1): 10.0, ("A", 40): 10.0}


@pytest.fixture
def table(spark, warehouse):
    warehouse.raw.overwrite(make_df(spark, "raw_bars", [bar("A", 1), bar("A", 40)]))
    return warehouse.raw


def test_create_initializes_empty_table_with_schema_idempotently(warehouse):
    warehouse.raw.create()
    warehouse.raw.create()
    assert warehouse.raw.current().number == 1
    assert warehouse.raw.read().schema.toNullable() == RAW_SCHEMA.toNullable()
    assert warehouse.raw.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshot_reads(
    spark, table
):
    folders_before = table.current().folders
    snapshot_df = table.read()
    table.upsert(make_df(spark, "raw_bars", [bar("A", 40, 11.0), bar("B", 41)]))

    assert get_closes_by_key(table.read()) == {
        ("A", 1): 10.0,
        ("A", 40): 11.0,
        ("B", 41): 10.0,
    }
    assert get_closes_by_key(snapshot_df) == INITIAL_CLOSES
    assert table.current().folders["2024-01-01"] == folders_before["2024-01-01"]
    assert table.superseded_folders() == [table.path(folders_before["2024-02-01"][0])]


@pytest.mark.parametrize(
    "rows",
    [
        [bar("B", 1), bar("B", 1)],
        [bar("A", 1)],
        [bar("B", 1, source=None)],
        [bar("B", 1, trade_date=None)],
    ],
    ids=["key twice", "key already stored", "null source", "null date"],
)
def test_constraint_violation_leaves_table_unchanged(spark, table, rows):
    with pytest.raises(ConstraintError):
        table.append(make_df(spark, "raw_bars", rows))
    assert get_closes_by_key(table.read()) == INITIAL_CLOSES


def test_task_failure_during_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn(
                "volume", F.raise_error(F.lit("lost")).cast("bigint")
            )
        )
    assert get_closes_by_key(table.read()) == INITIAL_CLOSES


def test_concurrent_write_conflict_rejects_later_commit(spark, table):
    def append_during_rewrite(existing_df):
        table.append(make_df(spark, "raw_bars", [bar("B", 1)]))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite(table.read(), append_during_rewrite)
    assert get_closes_by_key(table.read()) == {**INITIAL_CLOSES, ("B", 1): 10.0}


def test_repeated_appends_are_compacted_without_data_loss(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), RAW_SCHEMA, BAR_KEY, BY_TRADE_MONTH, max_folders=2
    )
    for day_number in (1, 2, 2, 3):
        table.insert_new(make_df(spark, "raw_bars", [bar("A", day_number)]))
    assert set(get_closes_by_key(table.read())) == {("A", 1), ("A", 2), ("A", 3)}
    assert len(table.current().folders["2024-01-01"]) <= 2


def test_scratch_data_uses_shared_directory_and_cleanup_is_scoped_to_context(spark):
    outer_df = materialize(spark.range(3))
    root = Path(get_scratch_root(spark))
    paths_before = set(root.iterdir())
    with tidy_scratch(spark):
        inner_df, count = materialize_with_count(spark.range(5), F.col("id") > 2)
        assert count == 2
        assert all(str(root) in path for path in inner_df.inputFiles())
    assert set(root.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
