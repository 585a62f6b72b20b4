"""Test the CLI end to end, from an empty directory to an audited and exported warehouse."""

import pytest

from barforge.cli import main
from barforge.plans.warehouse import Warehouse
from barforge.sources.lake import read_lake
from barforge.streaming.deliveries import DeliveryLanding
from tests.builders import make_batch, get_closes_by_key, make_delivery, make_df, run


def test_end_to_end_from_initial_load_to_export(spark, tmp_path, capsys):
    tables = {
        "load_runs": [run(1, ["A"], 1, 2)],
        "vendor_bars": [make_delivery(1, 1, "A", 1)],
        "record_batches": [make_batch(0, "A", 5, 5, [5])],
    }
    for name, rows in tables.items():
        make_df(spark, name, rows).write.parquet(f"{tmp_path}/input/{name}.parquet")
    source_args = ["--input", f"{tmp_path}/input"]
    target_args = ["--warehouse", f"{tmp_path}/it's here", "--name", "shell"]
    warehouse = Warehouse(spark, target_args[1])

    assert main(["daily", *source_args, *target_args]) == 0
    assert get_closes_by_key(spark.table("shell_marts.daily_snapshot")) == {
        ("A", 1): 20.0
    }
    assert main(["audit", *target_args]) == 0

    # The batch contains a zero close price, which fails the audit.
    assert main(["load-batches", "--raw-only", *source_args, *target_args]) == 0
    assert main(["audit", *target_args]) == 1
    assert "close_min" in capsys.readouterr().err

    assert (
        main(["publish", "--start", "2024-01-05", "--end", "2024-01-05", *target_args])
        == 0
    )
    assert main(["check-models", *target_args]) == 0
    assert (
        main(
            [
                "export-files",
                "--folder",
                f"{tmp_path}/lake",
                "--format",
                "csv",
                *target_args,
            ]
        )
        == 0
    )
    exported = get_closes_by_key(read_lake(spark, f"{tmp_path}/lake", "csv"))
    assert (
        exported
        == get_closes_by_key(warehouse.snapshot.read())
        == {("A", 1): 20.0, ("A", 5): 0.0}
    )


def test_query_writes_result_to_output_directory(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "table_extent",
                "--input",
                data_dir,
                "--output",
                f"{tmp_path}/extent",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/extent").columns == [
        "row_count",
        "first_date",
        "last_date",
    ]


def test_stream_resumes_from_checkpoint_and_ingests_new_files(spark, tmp_path):
    paths = [f"{tmp_path}/input", f"{tmp_path}/state"]
    for delivery_ids in ([1, 2], [2, 3]):
        deliveries_df = make_df(
            spark, "vendor_bars", [make_delivery(i, 1, "A", i) for i in delivery_ids]
        )
        deliveries_df.write.mode("append").parquet(f"{paths[0]}/vendor_bars.parquet")
        assert (
            main(["stream", "landing", "--input", paths[0], "--warehouse", paths[1]])
            == 0
        )
    assert set(get_closes_by_key(DeliveryLanding(spark, *paths).result())) == {
        ("A", 1),
        ("A", 2),
        ("A", 3),
    }


def test_missing_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["build", "--warehouse", str(tmp_path)])
