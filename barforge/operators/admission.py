"""Validation of bulk batches against the raw table's constraints.

A batch atomically deletes its date window and inserts its records, so records inside the window never conflict
with existing rows. An out-of-window record (``is_stray``) causes a key collision if the bar exists at that point,
which can depend on whether earlier batches were accepted. That history is only needed for the keys of
out-of-window records. One pass over those keys resolves nearly all batches; the rest are replayed sequentially
per symbol.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import first_matching_label, null_to_zero
from barforge.operators.scopes import inside, month_pieces
from barforge.operators.skew import assign_range_slices, with_preceding_max
from barforge.runtime import materialize, materialize_with_count
from barforge.schemas import BAR_KEY

BATCH_ORDER = ("submitted_at", "batch_id")
BATCH_HEADER_COLUMNS = ("batch_id", "symbol", "start_date", "end_date", "submitted_at")

_STATUSES_PER_ARROW_BATCH = 10_000


def validate_batches(
    batches: DataFrame, records: DataFrame, raw: DataFrame, decided: DataFrame
) -> DataFrame:
    """Return each batch with its ``status`` and ``inserted_rows``, as if applied sequentially to ``raw``.

    ``records`` holds the parsed records, with their batch's ``submitted_at`` and the ``is_stray`` flag.
    The status is 'accepted', 'bad_record', 'repeated_day' or 'key_collision'. Batches in ``decided`` keep their
    existing status, so that a rerun does not reject a batch for colliding with its own rows.
    """
    batch_stats = records.groupBy("batch_id").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("trade_date").alias("day_count"),
        F.bool_or(F.col("status") != "ok").alias("has_bad_record"),
        F.bool_or("is_stray").alias("has_stray"),
    )
    status_conditions = {
        "bad_record": F.col("has_bad_record"),
        "repeated_day": F.col("day_count") < F.col("record_count"),
        "open": F.col("has_stray"),
    }
    batch_statuses, pending_count = _materialize_statuses(
        batches.select(*BATCH_HEADER_COLUMNS)
        .join(batch_stats, "batch_id", "left")
        .join(decided.select("batch_id", "status"), "batch_id", "left")
        .withColumn(
            "status",
            F.coalesce(
                "status", first_matching_label(status_conditions, otherwise="accepted")
            ),
        )
    )
    if pending_count:
        operations = _build_key_operations(
            _filter_by_status(batch_statuses, "open", "accepted"), records, raw
        )
        batch_statuses = _update_statuses(
            batch_statuses, _resolve_pending_batches(operations)
        )
    inserted_rows = F.when(F.col("status") == "accepted", F.col("record_count"))
    return batch_statuses.select(
        *BATCH_HEADER_COLUMNS,
        "status",
        null_to_zero(inserted_rows).alias("inserted_rows"),
    )


def _build_key_operations(
    candidates: DataFrame, records: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return each candidate batch's net operation (insert or delete) on the keys of out-of-window records."""
    inserts = records.select(*BAR_KEY, *BATCH_ORDER, "is_stray").join(
        candidates.select("batch_id", "status"), "batch_id"
    )
    out_of_window_keys = inserts.filter("is_stray").select(*BAR_KEY).distinct()
    existing_keys = raw.join(out_of_window_keys, list(BAR_KEY), "left_semi").select(
        *BAR_KEY, F.lit(True).alias("was_stored")
    )
    key_states = materialize(
        out_of_window_keys.join(existing_keys, list(BAR_KEY), "left")
    )
    deletes = inside(
        key_states, month_pieces(candidates.select(*BATCH_HEADER_COLUMNS, "status"))
    )
    operations = (
        inserts.join(key_states, list(BAR_KEY))
        .unionByName(deletes, allowMissingColumns=True)
        .groupBy(*BAR_KEY, *BATCH_ORDER, "status", "was_stored")
        .agg(
            (F.count("is_stray") > 0).alias("leaves_row"),
            F.bool_or("is_stray").alias("is_stray"),
        )
    )
    return assign_range_slices(operations, BAR_KEY, BATCH_ORDER)


def _resolve_pending_batches(touches: DataFrame) -> DataFrame:
    """Resolve every pending ('open') batch in at most two passes, regardless of dependency chain length."""
    batch_statuses, pending_count = _materialize_statuses(_settle_once(touches))
    if not pending_count:
        return batch_statuses
    touches = _filter_by_status(
        _update_statuses(touches, batch_statuses), "open", "accepted"
    )
    unresolved_keys = materialize(
        _filter_by_status(touches, "open")
        .filter("is_stray")
        .select(*BAR_KEY)
        .distinct()
    )
    sorted_operations = (
        touches.join(unresolved_keys, list(BAR_KEY))
        .repartition("symbol")
        .sortWithinPartitions("symbol", *BATCH_ORDER)
    )
    return _update_statuses(
        batch_statuses,
        sorted_operations.mapInArrow(
            _replay_key_operations, "batch_id bigint, status string"
        ),
    )


def _replay_key_operations(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replay sorted key operations batch by batch. State is limited to one flag per day of the current symbol."""

    def iter_statuses() -> Iterator[dict]:
        chunks_with_day = (
            chunk.append_column("day", chunk["trade_date"].cast(pa.int32()))
            for chunk in chunks
        )
        rows = (
            row
            for chunk in chunks_with_day
            for row in chunk.drop_columns(["trade_date", "submitted_at"]).to_pylist()
        )
        for _, symbol_rows in groupby(rows, itemgetter("symbol")):
            exists_by_day = {}
            for (batch_id, status), batch_rows in groupby(
                symbol_rows, itemgetter("batch_id", "status")
            ):
                operations = list(batch_rows)
                out_of_window_inserts = [
                    op for op in operations if op["is_stray"] and status == "open"
                ]
                has_collision = any(
                    exists_by_day.get(op["day"], op["was_stored"])
                    for op in out_of_window_inserts
                )
                if not has_collision:
                    exists_by_day.update(
                        (op["day"], op["leaves_row"]) for op in operations
                    )
                yield {
                    "batch_id": batch_id,
                    "status": "key_collision" if has_collision else "accepted",
                }

    statuses = iter_statuses()
    while status_rows := list(islice(statuses, _STATUSES_PER_ARROW_BATCH)):
        yield pa.RecordBatch.from_pylist(status_rows)


def _settle_once(touches: DataFrame) -> DataFrame:
    """Return the new status of each pending batch. It stays 'open' if it depends on an earlier pending batch."""
    operation = F.struct(*BATCH_ORDER, "leaves_row")
    is_pending = F.col("status") == "open"
    is_insert = F.col("leaves_row")
    history_columns = {
        "last_certain": F.when(~is_pending, operation),
        "last_open_insert": F.when(is_pending & is_insert, operation),
        "last_open_delete": F.when(is_pending & ~is_insert, operation),
    }
    key_exists = F.coalesce("last_certain.leaves_row", "was_stored", F.lit(False))
    pending_reversal = F.when(key_exists, F.col("last_open_delete")).otherwise(
        F.col("last_open_insert")
    )
    is_resolved = pending_reversal.isNull() | F.coalesce(
        pending_reversal < F.col("last_certain"), F.lit(False)
    )
    status_conditions = {
        "key_collision": F.bool_or(is_resolved & key_exists),
        "accepted": F.bool_and(is_resolved),
    }
    return (
        with_preceding_max(
            _filter_by_status(touches, "open", "accepted"),
            BAR_KEY,
            BATCH_ORDER,
            history_columns,
        )
        .filter(is_pending & F.col("is_stray"))
        .groupBy("batch_id")
        .agg(first_matching_label(status_conditions, otherwise="open").alias("status"))
    )


def _materialize_statuses(batch_statuses: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(batch_statuses, F.col("status") == "open")


def _filter_by_status(df: DataFrame, *statuses: str) -> DataFrame:
    return df.filter(F.col("status").isin(*statuses))


def _update_statuses(df: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        df.join(updates.withColumnRenamed("status", "outcome"), "batch_id", "left")
        .withColumn("status", F.coalesce("outcome", "status"))
        .drop("outcome")
    )
