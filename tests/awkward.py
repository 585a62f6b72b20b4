"""Edge-case rows for every input table: NaN, infinities, ties, unusual symbols, malformed text and one skewed key.

All data here is synthetic, including the corrupted files and payloads.
"""

import json
import math
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from barforge.schemas import PAYLOAD_FIELDS, PRICE_COLUMNS
from barforge.sources.inputs import input_path
from tests.builders import bar, make_batch, day, make_delivery, timestamp_at_hour, run
from tests.comparing import Record

NAN, INF = math.nan, math.inf
EDGE_CASE_SYMBOLS = ["A", "A ", "a", "O'B=F", 'Q",\\|', "Ａ", "😀", "", "FLAT", "SHORT"]
EDGE_CASE_PRICES = [None, NAN, INF, -INF, 0.0, -3.5, 0.009, 0.01]
EDGE_CASE_VOLUMES = [None, NAN, INF, -0.9, -1.0, 1.9, 2.0**63, -1e30, 0.0]
EDGE_CASE_DATES = [
    "",
    "2024-02-30",
    "2024-1-5",
    "0000-01-01",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T00:00:00+09:00",
]
EDGE_CASE_PAYLOADS = [
    "",
    " {} ",
    "[{}]",
    "null",
    '{"symbol": "A"} trailing',
    '{"symbol": 5, "open": "10.0", "high": true, "low": null, "Close": 1, "volume": 1e2}',
    '{"note": "a,\\"b\\"",\r\n "trade_date": null,\n\r"close": [1]}',
    ' "quoted", \\ é ',
]
EDGE_CASE_RECORDS = [
    None,
    "",
    "[]",
    '{"trade_date": "2024-01-05"',
    '{"trade_date": "2024-01-05"} x',
    "{'trade_date': '2024-01-05'}",
    '{"trade_date": 20240105}',
    '{"trade_date": "2024-01-05 "}',
    '{"Trade_Date": "2024-01-05"}',
    *[
        f'{{"trade_date": "2024-01-05", {fragment}}}'
        for fragment in (
            '"close_price": "1.5"',
            '"close_price": NaN',
            '"close_price": true',
            '"close_price": [1]',
            '"close_price": 1e999',
            '"close_price": 0.1234567890123456789, "open_price": 7, "low_price": null',
            '"volume": -1.9',
            '"volume": 1.5e3',
            '"volume": 9223372036854775807',
            '"volume": 9223372036854775808',
            '"volume": 1e19',
            '"source": null',
            '"source": 5',
            '"source": ""',
            '"raw_payload": null',
            '"raw_payload": "text"',
            '"raw_payload": {"b": [1, {"c": null}], "é": 2.5}',
        )
    ],
]
EDGE_CASE_FILES = [
    (
        "csv",
        "Datetime,Close,Volume\r\n2024-01-02T09:00:00+09:00,1.5,-1.9\r\nTicker,x,y\r\n2024-01-03\r\n\r\n",
    ),
    (
        "csv",
        "Datetime,Date,Close,Close,,Extra\n2024-01-02,2024-01-03,1e2,junk\n2024-01-04,,junk\n",
    ),
    (
        "csv",
        "Date,Open,Volume\n2024-01-02,NaN,1e30\n2024-01-02,NaN,1e30\n2024-02-30,junk\n2024-01-05,.5,+7",
    ),
    ("csv", "Date,Close\n2024-01-02,1.5\n2024-01-03,1d"),
    ("csv", "2024-01-02,1.5\n2024-01-03,2.5"),
    ("csv", " Date,close\n2024-01-02,1.5"),
    ("CSV", "Date,Close\n2024-01-02,1.5"),
    (
        "jsonl",
        '{"Date": null, "Datetime": "2024-01-02"}\n{"Datetime": "2024-01-03 10:00", "Close": "NaN", "Low": ""}',
    ),
    (
        "jsonl",
        '[{"Date": "2024-01-02"}]\n{"Date": "2024-01-03"} x\n{"Date": "2024-01-04", "close": "x", "Open": 2}',
    ),
    ("jsonl", '{"Date": "2024-01-02", "Open": NaN, "Close": "1.5"}'),
    (
        "jsonl",
        '{"Date": "2024-01-02", "Close": 1}\n{"Date": "2024-01-03", "Close": true}',
    ),
]


def write_with_edge_case_rows(source_dir: str, target_dir: str, seed: int = 7) -> None:
    """Copy the input tables to ``target_dir``, appending edge-case rows that respect each table's key constraints."""
    rng = Random(seed)
    published_bars = _generate_bars(rng)
    runs = _generate_runs(rng)
    raw_bars = [
        _to_raw_record(rng, row) for row in published_bars if rng.random() > 0.05
    ]
    rows_by_table = {
        "published_bars": [row for row in published_bars if rng.random() > 0.05],
        "raw_bars": raw_bars,
        "load_runs": runs,
        "vendor_bars": _generate_deliveries(rng, runs),
        "instruments": _generate_instruments(),
        "vendor_files": [
            {
                "file_id": file_id,
                "symbol": "A",
                "file_format": file_format,
                "file_text": text,
                "received_at": timestamp_at_hour(0),
            }
            for file_id, (file_format, text) in enumerate(EDGE_CASE_FILES)
        ],
        "vendor_frames": _generate_frames(rng),
        "record_batches": _generate_batches(rng),
        "audit_rules": _generate_rules(),
        "task_events": _generate_events(rng),
        "bar_reviews": [
            {
                **row,
                "review_id": review_id,
                "is_bad": rng.choice([True, False, None]),
                "reviewed_at": timestamp_at_hour(review_id % 3),
            }
            for review_id, row in enumerate(rng.choices(raw_bars[::20], k=150))
        ],
    }
    for table_name, rows in rows_by_table.items():
        source_table = pq.read_table(input_path(source_dir, table_name))
        extended_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(extended_table, input_path(target_dir, table_name))


def _maybe_inject_edge_case(
    rng: Random, probability: float, default: object, edge_cases: list
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_bars(rng: Random) -> list[Record]:
    market_returns = [rng.gauss(0, 0.02) for _ in range(361)]
    rows = []
    for symbol in EDGE_CASE_SYMBOLS:
        price_level = 50.0
        for day_number in range(7, 15 if symbol == "SHORT" else 358):
            price_level *= math.exp(market_returns[day_number] + rng.gauss(0, 0.002))
            in_long_gap = symbol == "a" and (
                120 < day_number < 235 or 310 < day_number < 350
            )
            if in_long_gap or (
                day(day_number).weekday() >= 5
                and 7 < day_number < 357
                and rng.random() > 0.1
            ):
                continue
            close = 0.1 if symbol == "FLAT" else round(price_level, 3)
            prices = dict(
                zip(
                    PRICE_COLUMNS,
                    (
                        close * rng.choice([0.99, 1, 1.01]),
                        close * 1.02,
                        close * 0.98,
                        close,
                    ),
                )
            )
            prices = {
                name: _maybe_inject_edge_case(rng, 0.012, value, EDGE_CASE_PRICES)
                for name, value in prices.items()
            }
            if symbol == "" and 60 < day_number < 100:
                prices["close_price"] = None
            timestamp = timestamp_at_hour(
                rng.choice([-4416, -4417, -5000, 744])
            ) + timedelta(microseconds=rng.choice([0, 1]))
            volume = _maybe_inject_edge_case(
                rng, 0.05, day_number, [None, -1, 2**53 + 1]
            )
            rows.append(
                bar(
                    symbol,
                    day_number,
                    **prices,
                    volume=volume,
                    published_at=timestamp,
                    ingested_at=timestamp,
                )
            )
    return rows


def _to_raw_record(rng: Random, row: Record) -> Record:
    values = {
        field: row[name]
        for name, field in PAYLOAD_FIELDS.items()
        if math.isfinite(row[name] or 0)
    }
    payload = json.dumps(
        {"symbol": row["symbol"], "trade_date": str(row["trade_date"]), **values}
    )
    return {
        **row,
        "raw_payload": _maybe_inject_edge_case(rng, 0.05, payload, EDGE_CASE_PAYLOADS),
        "close_price": _maybe_inject_edge_case(
            rng, 0.01, row["close_price"], [*EDGE_CASE_PRICES, 900.0]
        ),
        "source": _maybe_inject_edge_case(rng, 0.02, row["source"], ["", " Archive "]),
    }


def _generate_runs(rng: Random) -> list[Record]:
    runs = []
    for run_id in range(1, 120):
        first_day = rng.randrange(20, 70)
        symbols = _maybe_inject_edge_case(
            rng,
            0.05,
            ["A", *rng.choices([*EDGE_CASE_SYMBOLS, None, "NEW"], k=2)],
            [None, [], [None]],
        )
        row = run(
            run_id,
            symbols,
            first_day,
            first_day + rng.randrange(-1, 12),
            desk=rng.choice(["x", None, "unknown"]),
        )
        row["triggered_at"] = timestamp_at_hour(rng.randrange(0, 2000, 120))
        row["interval_start"], row["interval_end"] = rng.choice(
            [(None, None), (timestamp_at_hour(-8016.5), timestamp_at_hour(-7944))]
        )
        for name in ("start_override", "end_override"):
            row[name] = _maybe_inject_edge_case(
                rng,
                0.2,
                _maybe_inject_edge_case(rng, 0.08, row[name], EDGE_CASE_DATES),
                [None],
            )
        runs.append({**row, "first": first_day})
    return [*runs, {**run(120, ["SHORT"], -3000, 800), "first": 30}]


def _generate_deliveries(rng: Random, runs: list[Record]) -> list[Record]:
    delivery_keys = [
        (row["run_id"], symbol, row["first"] + offset)
        for row in runs
        for symbol in dict.fromkeys(row["symbols"] or [])
        for offset in rng.sample(range(-1, 9), rng.randrange(6))
    ]
    rows = []
    for delivery_id, (run_id, symbol, day_number) in enumerate(
        [*delivery_keys, *rng.sample(delivery_keys, 25), *[(None, "A", 30)] * 300]
    ):
        overrides = {
            "open_price": _maybe_inject_edge_case(rng, 0.1, 50.0, EDGE_CASE_PRICES),
            "close_price": _maybe_inject_edge_case(
                rng, 0.05, rng.choice([40.0, 50.0, 60.0]), EDGE_CASE_PRICES
            ),
            "volume": _maybe_inject_edge_case(rng, 0.08, 7.0, EDGE_CASE_VOLUMES),
            "fetched_at": timestamp_at_hour(
                rng.choice([743.999, 744, 744.5, 1416, 1500])
            ),
        }
        if rng.random() < 0.1:
            overrides |= {
                "bar_date": None,
                "bar_time": _maybe_inject_edge_case(
                    rng, 0.5, f"{day(day_number)} 23:30:00-05:00", EDGE_CASE_DATES
                ),
            }
        rows.append(
            make_delivery(
                delivery_id,
                run_id,
                _maybe_inject_edge_case(rng, 0.01, symbol, [" a", "flat ", "\tA"]),
                day_number,
                **overrides,
            )
        )
    return [*rows, *rng.sample(rows, 60)]


def _generate_instruments() -> list[Record]:
    expiries = {"O'B=F": day(98), "Ａ": day(200), "😀": day(200), "a": day(500)}
    return [
        {
            "symbol": symbol,
            "commodity": "made up",
            "product": "P",
            "expiry_date": expiries.get(symbol),
        }
        for symbol in EDGE_CASE_SYMBOLS[:-1]
    ] + [
        {"symbol": symbol, "commodity": "unlisted", "product": symbol}
        for symbol in ("SHORT", "NO BARS")
    ]


def _generate_frames(rng: Random) -> list[Record]:
    def generate_cell() -> Record | None:
        field = rng.choice(["Open", "Close", "Volume", "close", None])
        amount = rng.choice([*EDGE_CASE_VOLUMES, 12.5])
        ticker = rng.choice([*EDGE_CASE_SYMBOLS[:3], None])
        return _maybe_inject_edge_case(
            rng, 0.1, {"field_name": field, "ticker": ticker, "amount": amount}, [None]
        )

    dates = [day(1), day(2), None]
    rows = [
        {
            "frame_id": i % 3,
            "bar_date": rng.choice(dates),
            "cells": [generate_cell() for _ in range(i)],
        }
        for i in range(25)
    ]
    return [*rows, *rows[10:15], {"frame_id": 4, "bar_date": day(1), "cells": None}]


def _generate_batches(rng: Random) -> list[Record]:
    rows = [
        make_batch(0, "A", 1, 9, [], records=EDGE_CASE_RECORDS),
        make_batch(1, "FLAT", 25, 70, [], records=None),
    ]
    for batch_id in range(2, 90):
        first_day = rng.randrange(24, 40)
        last_day = first_day + rng.randrange(-1, 5)
        days = [
            day_number
            for day_number in range(first_day, last_day + 1)
            if rng.random() < 0.4
        ]
        days += rng.choices(range(24, 44), k=rng.choice([0, 1, 1, 2]))
        symbol = rng.choice(["A", "A", "NEW"])
        rows.append(
            make_batch(
                batch_id,
                symbol,
                first_day,
                last_day,
                days,
                submitted_at=timestamp_at_hour(rng.randrange(20)),
            )
        )
    return rows


def _generate_rules() -> list[Record]:
    rules = [
        {
            "kind": "between",
            "target_column": "close_price",
            "min_value": NAN,
            "max_value": 60.0,
        },
        {
            "kind": "between",
            "target_column": "low_price",
            "min_value": -INF,
            "max_value": NAN,
        },
        {"kind": "between", "target_column": "trade_date", "min_value": 0.0},
        {"kind": "not_null", "target_column": "Close_Price"},
        {"kind": "NOT_NULL", "target_column": "close_price"},
        {"kind": "in_set", "target_column": "symbol", "allowed": ["A", "O'B=F", None]},
        {"kind": "in_set", "target_column": "raw_payload", "allowed": None},
        {"kind": "in_set", "target_column": "volume", "allowed": ["1"]},
    ]
    return [
        {"rule_id": rule_id, "suite": "awkward", **rule}
        for rule_id, rule in enumerate(rules)
    ]


def _generate_events(rng: Random) -> list[Record]:
    chain_edges = [([f"step {i}"], [f"step {i + 1}"]) for i in range(12)]
    irregular_edges = [
        (["step 0", None, "step 0"], ["step 7", "loop 1"]),
        (["own"], ["own"]),
        (None, ["step 3"]),
    ]
    cycle_edges = [
        (["loop 1"], ["loop 2"]),
        (["loop 2"], ["loop 1", "behind"]),
        (["x"], ["y"]),
        (["y"], ["x"]),
    ]
    rows = [
        {
            "event_type": "success",
            "event_time": timestamp_at_hour(0),
            "inputs": inputs,
            "outputs": outputs,
        }
        for inputs, outputs in [*chain_edges, *irregular_edges, *cycle_edges]
    ]
    for _ in range(400):
        rows.append(
            {
                "dag_name": rng.choice(["d1", "d2", None, "unknown_dag"]),
                "run_name": rng.choice(["r/1", "r=2", None]),
                "task_name": rng.choice(["hot", "hot", "t", None, "unknown_task"]),
                "logical_date": rng.choice([timestamp_at_hour(-1.5), None]),
                "attempt": rng.choice([1, 2, 3, None]),
                "event_type": rng.choice(
                    ["start", "success", "failure", "failure", "FAILURE"]
                ),
                "event_time": timestamp_at_hour(rng.randrange(110) / 2)
                + timedelta(microseconds=rng.choice([0, 0, 0, 1])),
                "error_text": rng.choice(
                    [None, "", "made-up error: 100%s\nsecond line"]
                ),
            }
        )
    rows = [{"event_id": event_id, **row} for event_id, row in enumerate(rows)]
    return [*rows, *rng.sample(rows, 40)]
