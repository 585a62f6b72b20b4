"""Tests that each data quality rule passes on clean bars and fails on the defect it targets."""

import math

import pytest

from barforge.monitoring.queries import failure_alerts
from barforge.operators.scopes import Scope
from barforge.plans.audits import run_table_audit
from barforge.quality.audit import QualityError, audit_rows
from barforge.quality.prices import find_payload_mismatches
from barforge.quality.queries import quarantine_bad_bars
from barforge.quality.rule_table import RULES_PER_SCAN, audit_by_rule_table
from barforge.quality.run_audits import audit_single_scope
from barforge.quality.suites import RAW_SUITE
from tests.builders import bar, day, make_df
from tests.comparing import assert_same_rows, read_input_records, records

CLEAN_BARS = [bar("A", 1, 0.01, volume=0), bar("A", 2, volume=None)]


def failures(report_df):
    return {
        row["rule_name"]: row["unexpected_count"]
        for row in records(report_df)
        if not row["success"]
    }


@pytest.mark.parametrize(
    "defects, expected",
    [
        ([], {}),
        (
            [bar(None, 3), bar("A", 4, raw_payload=None)],
            {"symbol_not_null": 1, "payload_not_null": 1},
        ),
        (
            [bar("A", 3, trade_date=None), bar("A", 4, volume=-1)],
            {"trade_date_not_null": 1, "volume_min": 1},
        ),
        ([bar("A", 3, None), bar("A", 4, math.nan)], {"close_not_null": 2}),
        ([bar("A", 3, 0.009), bar("A", 4, -math.inf)], {"close_min": 2}),
        ([bar("A", 2)] * 2, {"key_unique": 3}),
    ],
)
def test_each_defect_fails_only_its_rule(spark, defects, expected):
    assert (
        failures(
            audit_rows(make_df(spark, "raw_bars", [*CLEAN_BARS, *defects]), RAW_SUITE)
        )
        == expected
    )


def test_missing_column_fails_its_rules_without_raising(spark):
    renamed_df = make_df(spark, "raw_bars", CLEAN_BARS).withColumnRenamed(
        "volume", "Volume"
    )
    assert failures(audit_rows(renamed_df, RAW_SUITE)) == {
        "column_set": None,
        "volume_min": None,
    }


def test_scope_audit_checks_only_rows_in_scope(spark):
    raw_df = make_df(spark, "raw_bars", [*CLEAN_BARS, bar("B", 1), bar("A", 9, None)])
    instruments_df = make_df(spark, "instruments", [{"symbol": "A"}])
    report_df = audit_single_scope(raw_df, Scope(day(1), day(2), ["A"]))
    assert (report_df.count(), failures(report_df)) == (10, {})
    assert failures(audit_single_scope(raw_df, Scope(day(3), day(8), ["A"]))) == {
        "row_count": None
    }
    assert failures(
        audit_single_scope(raw_df, Scope(day(1), day(2)), instruments_df)
    ) == {"symbol_in_set": 1}


def test_table_audit_stores_results_once_and_reports_failure(spark, warehouse):
    make_df(spark, "raw_bars", [bar("A", 1, 0.0, volume=-1)]).createOrReplaceTempView(
        "suspect_bars"
    )
    for _ in range(2):
        audit_result = run_table_audit(warehouse, "suspect_bars", "monday")
    assert warehouse.table_audits.read().filter("run_name = 'monday'").count() == len(
        RAW_SUITE
    )
    with pytest.raises(QualityError, match="close_min, volume_min"):
        audit_result.raise_for_failure()


@pytest.mark.parametrize("count", [0, RULES_PER_SCAN + 2])
def test_audit_handles_empty_and_multi_scan_rule_tables(spark, count):
    rules = [
        (rule_id, "s", "between", "close_price", float(rule_id))
        for rule_id in range(count)
    ]
    report_df = audit_by_rule_table(
        make_df(spark, "raw_bars", [bar("A", 1, 50.0)]),
        make_df(spark, "audit_rules", rules),
    )
    assert dict(report_df.select("rule_id", "unexpected_count").collect()) == {
        n: int(n > 50) for n in range(count)
    }


def test_detects_payload_type_and_syntax_mismatches(spark):
    # Synthetic payloads, each deliberately corrupted in one place.
    valid_payload = '{"symbol": "S", "trade_date": "2024-01-01", "open": 5, "high": 5.0, "low": 5e0, "close": 5, "volume": 100}'
    edits = {
        "sound": ("", "", None),
        "text": ('"open": 5', '"open": "5"', ("open", "differs")),
        "case": ('"low"', '"Low"', ("low", "absent")),
        "trailing": ("}", "} x", ("*", "unreadable")),
        "twice": ("}", "}, {}", ("*", "unreadable")),
        "cut": ("}", ', "note', ("*", "unreadable")),
        "7": ('"7"', "7", ("symbol", "differs")),
    }
    rows = [
        bar(
            symbol,
            1,
            5.0,
            raw_payload=valid_payload.replace("S", symbol).replace(old, new),
        )
        for symbol, (old, new, _) in edits.items()
    ]
    mismatches = (
        find_payload_mismatches(make_df(spark, "raw_bars", rows))
        .drop("trade_date")
        .collect()
    )
    assert sorted(mismatches) == sorted(
        (symbol, *expected) for symbol, (_, _, expected) in edits.items() if expected
    )


def test_every_delivery_is_accepted_or_quarantined_with_original_record(
    spark, data_dir, tmp_path
):
    quarantine_bad_bars(spark, data_dir, str(tmp_path))
    accepted, quarantined = (
        records(spark.read.parquet(f"{tmp_path}/{name}/data/*/*"))
        for name in ("accepted", "quarantine")
    )
    deliveries_by_id = {
        row["delivery_id"]: row for row in read_input_records(data_dir, "vendor_bars")
    }
    assert sorted(row["delivery_id"] for row in [*accepted, *quarantined]) == sorted(
        deliveries_by_id
    )
    assert_same_rows(
        [row["original"] for row in quarantined],
        [deliveries_by_id[row["delivery_id"]] for row in quarantined],
    )


def test_failure_alerts_are_idempotent(spark, data_dir, tmp_path):
    initial_alerts = records(failure_alerts(spark, data_dir, str(tmp_path)))
    assert_same_rows(failure_alerts(spark, data_dir, str(tmp_path)), initial_alerts)
