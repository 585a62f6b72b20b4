"""Test loading vendor files from a directory or table into the raw and published tables."""

import json

import pytest

from barforge.cli import main
from barforge.plans.files import load_files, get_unpublished_files
from barforge.plans.warehouse import create_scratch_warehouse
from barforge.quality.suites import RAW_SUITE
from tests.builders import (
    bar,
    get_closes_by_key,
    day,
    make_df,
    timestamp_at_hour,
    make_bar_series,
)


def make_download(file_id, symbol, *bars):
    """Build a vendor file row with a CSV of (day, close) pairs, using ``file_id`` as the hour it was received."""
    csv_text = "\n".join(
        [
            "Close,Note,Datetime",
            *[f"{close},x,{day(day_number)}T09:00" for day_number, close in bars],
        ]
    )
    return file_id, symbol, "csv", csv_text, timestamp_at_hour(file_id)


# The data errors in these files are synthetic.
FILES = [
    make_download(1, "A", (1, 1), (3, 1)),
    make_download(2, "A", (3, 0), (4, 2)),
    make_download(3, "A", (1, 3), (1, 3)),
    make_download(4, "A", (1, "n/a")),
    make_download(5, "A"),
    (
        6,
        "B",
        "jsonl",
        json.dumps({"Date": str(day(1)), "Close": 6}),
        timestamp_at_hour(6),
    ),
]


@pytest.fixture(scope="module")
def loaded(spark):
    warehouse = create_scratch_warehouse(spark)
    warehouse.raw.overwrite(
        make_df(spark, "raw_bars", make_bar_series("A", [10.0] * 4))
    )
    warehouse.published.overwrite(
        make_df(spark, "published_bars", make_bar_series("A", [10.0] * 4))
    )
    load_files(warehouse, make_df(spark, "vendor_files", FILES))
    return warehouse


def test_file_overwrites_its_date_range_and_invalid_bars_stay_in_raw(loaded):
    assert get_closes_by_key(loaded.raw.read()) == {
        ("A", 1): 1,
        ("A", 3): 0,
        ("A", 4): 2,
        ("B", 1): 6,
    }
    assert get_closes_by_key(loaded.published.read()) == {
        ("A", 1): 1,
        ("A", 3): 1,
        ("A", 4): 10,
        ("B", 1): 6,
    }
    assert (
        json.loads(loaded.raw.read().filter("symbol = 'B'").first().raw_payload)[
            "close"
        ]
        == 6
    )


def test_loaded_files_are_audited_and_unpublished_files_report_reason(loaded):
    audit_counts = dict(loaded.file_audits.read().groupBy("file_id").count().collect())
    assert audit_counts == dict.fromkeys([1, 2, 6], len(RAW_SUITE))
    assert {
        row.file_id: (row.status, row.reason)
        for row in get_unpublished_files(loaded).collect()
    } == {
        2: ("audit_failed", "Failed rules: close_min"),
        3: ("load_failed", "The file holds a trade date twice."),
        4: ("rejected", "Line 2 holds a value that is no number: n/a"),
        5: ("empty", "No dated bar could be read."),
    }


def test_duplicate_and_late_files_do_not_overwrite_newer_bars(spark, warehouse):
    newer_file = make_download(2, "A", (2, 2), (4, 2))
    older_file = make_download(1, "A", (1, 1), (2, 1), (3, 1))
    load_files(warehouse, make_df(spark, "vendor_files", [newer_file]))
    warehouse.published.upsert(make_df(spark, "published_bars", [bar("A", 4, 77.0)]))
    load_files(warehouse, make_df(spark, "vendor_files", [newer_file, older_file]))
    assert get_closes_by_key(warehouse.published.read()) == {
        ("A", 1): 1,
        ("A", 2): 2,
        ("A", 4): 77,
    }


def test_directory_supports_scoped_load_then_full_load(spark, warehouse, tmp_path):
    for symbol in "AB":
        (tmp_path / f"symbol={symbol}").mkdir()
        (tmp_path / f"symbol={symbol}" / "bars.csv").write_text(
            make_download(1, symbol, (1, 1), (2, 2))[3]
        )
    warehouse.raw.create()
    command = [
        "load-downloads",
        "--folder",
        str(tmp_path),
        "--warehouse",
        warehouse.location,
    ]
    assert main([*command, "--symbol", "A", "--end", str(day(1))]) == 0
    assert get_closes_by_key(warehouse.published.read()) == {("A", 1): 1}
    assert main(command) == 0
    published_version = warehouse.published.current()
    assert get_closes_by_key(warehouse.published.read()) == {
        ("A", 1): 1,
        ("A", 2): 2,
        ("B", 1): 1,
        ("B", 2): 2,
    }
    assert main(command) == 0 and warehouse.published.current() == published_version
