"""Parsing and validation of JSON records from bulk loads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import parse_iso_date
from barforge.functions.numbers import finite_or_null
from barforge.functions.payloads import (
    allow_duplicate_json_keys,
    variant_to_number,
    parse_json_object,
    json_text,
)
from barforge.functions.rows import first_matching_label, alias_columns, explode_records
from barforge.schemas import (
    DEFAULT_SOURCE,
    EMPTY_PAYLOAD,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
)


def parse_records(batches_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each record into a typed row, numbered from 1 within its batch, passing through the ``keep`` columns.

    Defaults apply only to missing keys; explicit nulls are preserved. ``status`` is 'ok' or the first validation
    error, in which case all of the record's parsed values are null.
    """
    allow_duplicate_json_keys(batches_df.sparkSession)
    json_object = F.col("members")
    keys = ("trade_date", *MEASURE_COLUMNS, "source", "raw_payload")
    raw_values = {key: F.col(f"given_{key}") for key in keys}

    def parse_or_default(
        key: str, parser: Callable[[Column], Column], default: str
    ) -> Column:
        return F.when(raw_values[key].isNull(), default).otherwise(
            parser(raw_values[key])
        )

    def is_invalid_number(measure: str) -> Column:
        return (
            F.col(measure).isNull()
            & raw_values[measure].isNotNull()
            & ~F.is_variant_null(raw_values[measure])
        )

    parsed_values = {
        "trade_date": parse_iso_date(json_text(raw_values["trade_date"])),
        **{
            name: finite_or_null(variant_to_number(raw_values[name]))
            for name in PRICE_COLUMNS
        },
        "volume": variant_to_number(raw_values["volume"], "bigint"),
        "source": parse_or_default("source", json_text, DEFAULT_SOURCE),
        "raw_payload": parse_or_default("raw_payload", F.to_json, EMPTY_PAYLOAD),
    }
    failure_conditions = {
        "bad_json": json_object.isNull(),
        "bad_date": F.col("trade_date").isNull(),
        "bad_number": F.greatest(
            *[is_invalid_number(measure) for measure in MEASURE_COLUMNS]
        ),
        "bad_source": F.col("source").isNull(),
    }
    return (
        batches_df.select(
            "batch_id",
            "symbol",
            *keep,
            F.posexplode("records").alias("place", "record"),
        )
        .withColumn("members", parse_json_object(F.col("record")))
        # Use a generator to look up each key once; with a plain projection, Spark would repeat the lookup at every use.
        .select(
            "*", explode_records([{f"given_{key}": json_object[key] for key in keys}])
        )
        .withColumns(parsed_values)
        .withColumn("status", first_matching_label(failure_conditions, otherwise="ok"))
        .select(
            "batch_id",
            (F.col("place") + 1).alias("record_no"),
            "status",
            "symbol",
            *alias_columns(
                {
                    name: F.when(F.col("status") == "ok", F.col(name))
                    for name in parsed_values
                }
            ),
            *keep,
        )
    )
