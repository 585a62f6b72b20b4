"""Serialization and strict parsing of the JSON payloads stored with raw bars."""

import json
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barforge.functions.rows import alias_columns
from barforge.schemas import EMPTY_PAYLOAD, BAR_KEY, PAYLOAD_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinel marking the end of the text being parsed. It is randomized per job, so input data cannot spoof it.
_END_KEY = "symbol"
_END_VALUE = f"end-{uuid.uuid4().hex}"
_NON_STRING_JSON_PATTERN = r"\A(?:[-0-9\[{]|true\z|false\z|Infinity\z)"


def expected_payload_values() -> dict[str, Column]:
    """Map each key of a bar's payload to its expected value."""
    return {
        "symbol": F.col("symbol"),
        "trade_date": F.col("trade_date").cast("string"),
        **{field: F.col(measure) for measure, field in PAYLOAD_FIELDS.items()},
    }


def raw_payload() -> Column:
    """Serialize the current bar as a JSON object with explicit nulls."""
    fields = alias_columns(expected_payload_values())
    # The fallback makes the column non-nullable, so Spark can skip serialization in an audit's null check.
    return F.coalesce(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}),
        F.lit(EMPTY_PAYLOAD),
    )


def payload_matches_fast(payload: Column) -> Column:
    """Check that a payload matches its bar using a single typed parse. A false result may be inconclusive.

    A typed parse cannot distinguish a null from a missing key, or the string "5" from the number 5, so bars
    with a null measure or a symbol that looks like a non-string JSON value never pass.
    """
    expected = {
        name: value if name in BAR_KEY else value.cast("double")
        for name, value in expected_payload_values().items()
    }
    fields_ddl = ", ".join(
        f"{name}: {'string' if name in BAR_KEY else 'double'}" for name in expected
    )
    is_unambiguous = F.least(
        ~F.col("symbol").rlike(_NON_STRING_JSON_PATTERN),
        *map(F.isnotnull, expected.values()),
    )
    return is_unambiguous & _parse_single_object(
        payload, f"struct<{fields_ddl}>"
    ).eqNullSafe(F.struct(*alias_columns(expected)))


def parse_json_object(text: Column, value_type: str = "variant") -> Column:
    """Parse a string containing exactly one JSON object into a map, returning null for any other input.

    A map distinguishes a missing key from an explicit null. Variant values require ``allow_duplicate_json_keys``.
    """
    return _parse_single_object(text, f"map<string, {value_type}>")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants for this session. They are valid JSON, but Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_text(value: Column) -> Column:
    """Cast the variant to a string if it is a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_to_number(value: Column, number_type: str = "double") -> Column:
    """Cast the variant to ``number_type`` if it is a JSON number within range, otherwise return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        value.try_cast(number_type),
    )


def _parse_single_object(text: Column, object_type: str) -> Column:
    """Parse one JSON object, wrapping it in an array with a sentinel because Spark ignores trailing content."""

    def ends_with_sentinel(elements: Column) -> Column:
        return (F.size(elements) == 2) & (
            F.get(elements, 1)[_END_KEY].try_cast("string") == _END_VALUE
        )

    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f",{json.dumps({_END_KEY: _END_VALUE})}]")
    )
    # Validating inside a lambda evaluates the parse once; a conditional would evaluate it twice.
    parsed = F.array(
        F.from_json(wrapped_json, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
    )
    return F.get(F.get(F.filter(parsed, ends_with_sentinel), 0), 0)
