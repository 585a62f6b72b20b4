"""Test bulk loads against a reference implementation that applies batches sequentially."""

from random import Random

from barforge.operators import admission
from barforge.plans.bulk import bulk_load
from barforge.plans.queries import bulk_load_and_publish
from barforge.plans.warehouse import create_scratch_warehouse
from barforge.sources.inputs import read_input
from barforge.sources.queries import apply_load_defaults
from tests import brute_force
from tests.builders import bar, make_batch, get_closes_by_key, make_df
from tests.comparing import assert_same_rows, read_input_records, records


def reference_bulk_load(data_dir):
    tables = [
        brute_force.index_by_key(read_input_records(data_dir, name))
        for name in ("raw_bars", "published_bars")
    ]
    return brute_force.bulk_load(
        read_input_records(data_dir, "record_batches"), *tables
    )


def get_batch_statuses(report_df):
    return {row["batch_id"]: row["status"] for row in records(report_df)}


def test_record_parsing_matches_reference_json_parser(spark, data_dir):
    expected = [
        {
            "batch_id": row["batch_id"],
            "record_no": record_no,
            "symbol": row["symbol"],
            **brute_force.parse_record(text),
        }
        for row in read_input_records(data_dir, "record_batches")
        for record_no, text in enumerate(row["records"] or [], start=1)
    ]
    assert_same_rows(apply_load_defaults(spark, data_dir), expected)


def test_published_table_matches_sequential_load(spark, data_dir):
    _, published, _ = reference_bulk_load(data_dir)
    assert_same_rows(bulk_load_and_publish(spark, data_dir), published.values())


def test_raw_only_load_writes_only_raw_table_and_batch_log(spark, data_dir):
    warehouse = create_scratch_warehouse(spark, data_dir)
    bulk_load(warehouse, read_input(spark, data_dir, "record_batches"), raw_only=True)
    raw, _, accepted = reference_bulk_load(data_dir)
    assert_same_rows(warehouse.raw.read(), raw.values())
    accepted_log_df = warehouse.batch_log.read().filter("status = 'accepted'")
    assert (
        dict(accepted_log_df.select("batch_id", "inserted_rows").collect()) == accepted
    )
    assert warehouse.published.current().number == 0


def test_dry_run_resolves_chained_key_collisions_without_writing(spark, warehouse):
    # Each batch inserts its own day and the next, so every second batch has a key collision.
    chained_batches = [
        make_batch(batch_id, "A", 100, 100, [batch_id, batch_id + 1])
        for batch_id in range(1, 5)
    ]
    invalid_batches = [
        make_batch(5, "A", 1, 9, [1, 1]),
        make_batch(6, "A", 1, 9, [], records=["{"]),
    ]
    report_df = bulk_load(
        warehouse,
        make_df(spark, "record_batches", [*chained_batches, *invalid_batches]),
        dry_run=True,
    )
    expected_statuses = [
        "accepted",
        "key_collision",
        "accepted",
        "key_collision",
        "repeated_day",
        "bad_record",
    ]
    assert get_batch_statuses(report_df) == dict(enumerate(expected_statuses, start=1))
    assert warehouse.raw.current().number == warehouse.batch_log.current().number == 0


def test_rerun_does_not_collide_with_its_own_rows(spark, warehouse):
    batches_df = make_df(spark, "record_batches", [make_batch(1, "A", 1, 2, [1, 40])])
    bulk_load(warehouse, batches_df, raw_only=True)
    assert get_batch_statuses(bulk_load(warehouse, batches_df)) == {1: "accepted"}
    assert get_closes_by_key(warehouse.raw.read()) == {("A", 1): 1.0, ("A", 40): 1.0}
    assert get_closes_by_key(warehouse.published.read()) == {("A", 1): 1.0}


def test_reload_does_not_overwrite_newer_bars(spark, warehouse):
    first_batch = make_batch(1, "A", 1, 2, [1])
    bulk_load(warehouse, make_df(spark, "record_batches", [first_batch]))
    for table, name in (
        (warehouse.raw, "raw_bars"),
        (warehouse.published, "published_bars"),
    ):
        table.upsert(make_df(spark, name, [bar("A", 1, 77.0)]))
    bulk_load(
        warehouse,
        make_df(spark, "record_batches", [first_batch, make_batch(2, "A", 3, 3, [3])]),
    )
    assert (
        get_closes_by_key(warehouse.raw.read())
        == get_closes_by_key(warehouse.published.read())
        == {("A", 1): 77.0, ("A", 3): 2.0}
    )


def test_long_batch_dependency_chains_need_only_one_resolution_pass(
    spark, warehouse, monkeypatch
):
    rng = Random(0)
    calls = []
    original_settle_once = admission._settle_once
    batches = [
        make_batch(batch_id, "A", 900, 900, [batch_id, batch_id + 1])
        for batch_id in range(1, 201)
    ]
    for batch_id in range(201, 600):
        start_day = rng.randrange(1, 12)
        batches.append(
            make_batch(
                batch_id,
                rng.choice("BC"),
                start_day,
                start_day + rng.randrange(4),
                rng.sample(range(1, 12), 2),
            )
        )
    existing_bars = [bar("B", day_number) for day_number in (2, 5, 7)]
    warehouse.raw.overwrite(make_df(spark, "raw_bars", existing_bars))
    monkeypatch.setattr(
        admission,
        "_settle_once",
        lambda df: calls.append(1) or original_settle_once(df),
    )
    report_df = bulk_load(
        warehouse, make_df(spark, "record_batches", batches), dry_run=True
    )
    _, _, accepted = brute_force.bulk_load(
        batches, brute_force.index_by_key(existing_bars), {}
    )
    assert {
        batch_id
        for batch_id, status in get_batch_statuses(report_df).items()
        if status == "accepted"
    } == accepted.keys()
    assert len(calls) == 1
