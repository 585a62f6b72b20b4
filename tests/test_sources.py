"""Tests for vendor file parsing and data lake exports."""

import json
import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from barforge.operators.normalize import normalize_vendor_bars
from barforge.operators.scopes import Scope
from barforge.quality.queries import payload_mismatches
from barforge.sources.inputs import read_input
from barforge.sources.lake import LAKE_FORMATS, export_lake, read_lake
from barforge.sources.record_batches import parse_records
from barforge.sources.vendor_files import (
    FEED_COLUMNS,
    parse_downloads,
    read_downloads,
    scan_feed,
)
from tests.builders import bar, make_batch, get_closes_by_key, day, make_df
from tests.comparing import records


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_all_feed_formats_return_same_bars(spark, tmp_path, file_format):
    rows = [
        {
            "symbol": "A",
            "Date": "2024-01-02T00:00:00+09:00",
            "Close": math.nan,
            "Volume": -1.9,
        },
        {"symbol": "A", "Date": "2024-01-03", "Close": 2.5, "Volume": math.nan},
        {"symbol": "A", "Date": "2024-01"},
        {"symbol": "A", "Date": "2024-01-04"},
        {"symbol": "B", "Date": "2024-01-03"},
    ]
    feed_dir = str(tmp_path / "feed")
    make_df(spark, FEED_COLUMNS, rows).write.format(file_format).option(
        "header", True
    ).save(feed_dir)
    bars = (
        scan_feed(spark, feed_dir, file_format, Scope(day(2), day(3), ["A"]))
        .orderBy("trade_date")
        .collect()
    )
    assert [(row.trade_date, row.close_price, row.volume) for row in bars] == [
        (day(2), None, -1),
        (day(3), 2.5, None),
    ]


def test_csv_feed_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "usual.csv": "symbol,Date,Open,High,Low,Close,Adj Close,Volume\nA,2024-01-02,1,2,3,4,5,6\nB,2024-01-02,,,,,,\n",
        "other.csv": '"Close",Datetime,symbol\r\n7.5,2024-01-03T00:00:00+09:00,"A"\r\n8,2024-01-09,A\r\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    bars = scan_feed(spark, str(tmp_path), "csv", Scope(day(1), day(5), ["A"])).orderBy(
        "trade_date"
    )
    assert bars.collect() == [
        ("A", day(2), 1, 2, 3, 4, 6),
        ("A", day(3), None, None, None, 7.5, None),
    ]
    (tmp_path / "headless.csv").write_text("A,2024-01-04,1\n")
    with pytest.raises(PySparkException, match="no header"):
        scan_feed(spark, str(tmp_path), "csv").collect()


def test_json_parsing_rejects_trailing_text_but_allows_duplicate_keys(spark, tmp_path):
    # Synthetic records, most of them intentionally malformed.
    record = '{"trade_date": "2024-01-05"}'
    json_strings = [
        f"{record}] junk",
        f"{record},{record}",
        f"{record},",
        record[:-1] + ', "note": {"a": 1, "a": 2}}',
    ]
    parsed = parse_records(
        make_df(
            spark.newSession(),
            "record_batches",
            [make_batch(1, "A", 1, 9, [], records=json_strings)],
        )
    )
    assert [row.status for row in parsed.orderBy("record_no").collect()] == [
        "bad_json"
    ] * 3 + ["ok"]

    prices = dict.fromkeys(("open", "high", "low", "close"), 10)
    values = {"trade_date": "2024-01-01", **prices, "volume": 100}
    payloads = {symbol: json.dumps({"symbol": symbol, **values}) for symbol in "AB"}
    raw = [
        bar("A", 1, raw_payload=payloads["A"]),
        bar("B", 1, raw_payload=payloads["B"] + "] junk"),
    ]
    make_df(spark, "raw_bars", raw).write.parquet(f"{tmp_path}/raw_bars.parquet")
    assert payload_mismatches(spark, str(tmp_path)).select(
        "symbol", "problem"
    ).collect() == [("B", "unreadable")]

    lines = '{"Date":"2024-01-02","Close":1}\n{"Date":"2024-01-03","Close":2}]'
    files = make_df(spark, "vendor_files", [(1, "A", "jsonl", lines)])
    assert get_closes_by_key(parse_downloads(files).bars) == {("A", 2): 1.0}


def test_normalize_allows_missing_and_extra_columns(spark):
    schema = "symbol string, Datetime timestamp_ntz, Volume bigint, Dividends double"
    (row,) = normalize_vendor_bars(
        make_df(spark, schema, [("A", datetime(2024, 1, 2, 23, 30), 2**53 + 1, 1.0)])
    ).collect()
    assert tuple(row) == ("A", day(2), None, None, None, None, 2**53 + 1)


def test_normalize_raises_on_non_numeric_value_or_missing_date_column(spark):
    invalid_df = make_df(
        spark, "symbol string, Date date, Close string", [("A", day(1), "halted")]
    )
    with pytest.raises(PySparkException):
        normalize_vendor_bars(invalid_df).collect()
    with pytest.raises(ValueError, match="Date or Datetime"):
        normalize_vendor_bars(invalid_df.drop("Date"))


def test_parses_download_directory_and_reports_rejects(spark, tmp_path):
    # Synthetic downloads; the last is intentionally malformed.
    files = {
        "symbol=007/first.csv": "Close,Date\n1.5,2024-01-02\n",
        "symbol=B%3DF/second.jsonl": '{"Date": "2024-01-03", "Close": 2.5}\n',
        "symbol=C/third.csv": "Date,Close\n2024-01-02,1.5\n2024-01-03,halted\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    parsed = parse_downloads(read_downloads(spark, str(tmp_path)))
    assert get_closes_by_key(parsed.bars) == {("007", 2): 1.5, ("B=F", 3): 2.5}
    assert [
        (row.symbol, row.line_no, row.junk_value) for row in parsed.rejected.collect()
    ] == [("C", 3, "halted")]


@pytest.mark.parametrize("file_format", LAKE_FORMATS)
def test_lake_export_overwrites_previous_export_and_round_trips(
    spark, data_dir, tmp_path, file_format
):
    raw = read_input(spark, data_dir, "raw_bars")
    export_lake(
        make_df(spark, "raw_bars", [bar("OLD", -4000), bar("A", 8)]),
        str(tmp_path),
        file_format,
    )
    export_lake(raw, str(tmp_path), file_format)
    exported = read_lake(spark, str(tmp_path), file_format)
    assert sorted(map(repr, records(exported))) == sorted(map(repr, records(raw)))
    source, options = LAKE_FORMATS[file_format]
    assert (
        spark.read.format(source)
        .options(**options)
        .load(f"{tmp_path}/{file_format}")
        .count()
        == raw.count()
    )
