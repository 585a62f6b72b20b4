"""Naive row-by-row reference implementations of the jobs in plain Python."""

import json
import math
import re
from collections import defaultdict
from datetime import date

from barforge.schemas import MEASURE_COLUMNS, PRICE_COLUMNS, PUBLISHED_SCHEMA
from tests.comparing import Record

BarsByKey = dict[tuple[str, date], Record]


def index_by_key(rows: list[Record]) -> BarsByKey:
    return {(row["symbol"], row["trade_date"]): row for row in rows}


def parse_record(text: str | None) -> Record:
    """Parse a bulk-load JSON record into its validation status and column values."""
    null_values = dict.fromkeys(
        ("trade_date", *MEASURE_COLUMNS, "source", "raw_payload")
    )
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        parsed = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return {"status": "bad_json", **null_values}
    try:
        trade_date = date.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d", parsed.get("trade_date"))[0]
        )
    except (TypeError, ValueError):
        return {"status": "bad_date", **null_values}
    raw_measures = {
        name: parsed[name] for name in MEASURE_COLUMNS if parsed.get(name) is not None
    }
    all_finite = all(
        type(value) in (int, float) and math.isfinite(value)
        for value in raw_measures.values()
    )
    if not all_finite or not -(2**63) <= raw_measures.get("volume", 0) < 2**63:
        return {"status": "bad_number", **null_values}
    if not isinstance(source := parsed.get("source", "vendor"), str):
        return {"status": "bad_source", **null_values}
    measures = {
        name: float(value) if name in PRICE_COLUMNS else int(value)
        for name, value in raw_measures.items()
    }
    payload = json.dumps(parsed.get("raw_payload", {}))
    return {
        "status": "ok",
        **null_values,
        "trade_date": trade_date,
        **measures,
        "source": source,
        "raw_payload": payload,
    }


def bulk_load(
    batches: list[Record], raw: BarsByKey, published: BarsByKey
) -> tuple[BarsByKey, BarsByKey, dict[int, int]]:
    """Apply all batches and return the raw table, the published table and the insert count per accepted batch."""
    insert_counts = {}
    for batch in sorted(
        batches, key=lambda batch: (batch["submitted_at"], batch["batch_id"])
    ):
        rows = [
            {"symbol": batch["symbol"], **parse_record(text)}
            for text in batch["records"] or []
        ]
        if any([row.pop("status") != "ok" for row in rows]):
            continue
        outside_window = {
            key: row for key, row in raw.items() if not _in_window(key, batch)
        }
        merged = outside_window | index_by_key(
            [{**row, "ingested_at": batch["submitted_at"]} for row in rows]
        )
        if len(merged) < len(outside_window) + len(rows):
            continue
        raw, insert_counts[batch["batch_id"]] = merged, len(rows)
        published = {
            key: row for key, row in published.items() if not _in_window(key, batch)
        } | {
            key: {
                name: row.get(name, batch["submitted_at"])
                for name in PUBLISHED_SCHEMA.names
            }
            for key, row in raw.items()
            if _in_window(key, batch)
        }
    return raw, published, insert_counts


def _in_window(key: tuple[str, date], batch: Record) -> bool:
    return (
        key[0] == batch["symbol"] and batch["start_date"] <= key[1] <= batch["end_date"]
    )


def closes(bars: list[Record]) -> dict[str, dict[date, float]]:
    """Return each symbol's finite, positive close prices in date order."""
    closes_by_symbol = defaultdict(dict)
    for (symbol, day), row in sorted(index_by_key(bars).items()):
        if row["close_price"] is not None and 0 < row["close_price"] < math.inf:
            closes_by_symbol[symbol][day] = row["close_price"]
    return closes_by_symbol


def compute_clipped_returns(bars: list[Record]) -> dict[str, dict[date, float]]:
    return {
        symbol: {
            day: max(-0.2, min(0.2, math.log(prices[day] / prices[prev_day])))
            for prev_day, day in zip(prices, list(prices)[1:])
        }
        for symbol, prices in closes(bars).items()
    }


def compute_smoothed_bars(bars: list[Record]) -> list[Record]:
    rows = []
    for symbol, prices in closes(bars).items():
        fast_ema = slow_ema = prev_close = next(iter(prices.values()))
        signal = gain = loss = 0.0
        for i, (day, close) in enumerate(prices.items()):
            fast_ema = fast_ema + (close - fast_ema) * 2 / 13
            slow_ema = slow_ema + (close - slow_ema) * 2 / 27
            signal += (fast_ema - slow_ema - signal) * 2 / 10
            decay = 13 / 14 if i > 14 else 1
            gain = gain * decay + max(close - prev_close, 0) / 14
            loss = loss * decay + max(prev_close - close, 0) / 14
            rsi = 100 * gain / (gain + loss) if i >= 14 and gain + loss else None
            indicators = {
                "ema_12": fast_ema,
                "ema_26": slow_ema,
                "macd": fast_ema - slow_ema,
                "macd_signal": signal,
                "rsi_14": rsi,
            }
            rows.append({"symbol": symbol, "trade_date": day, **indicators})
            prev_close = close
    return rows


def evaluate_garch(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    """Return the GARCH(1,1) log-likelihood of the returns and the one-step-ahead volatility forecast."""
    variance = long_run_variance = sum(value**2 for value in returns) / len(returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(variance) + value**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def area_under_roc(rows: list[Record], score_col: str, label_col: str) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        [row[score_col] for row in rows if row[label_col] is label]
        for label in (True, False)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
