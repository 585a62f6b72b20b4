"""Helpers for comparing results, ignoring row order, floating-point error and JSON formatting."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from barforge.sources.inputs import INPUT_SCHEMAS, input_path

Record = dict[str, object]


def records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def read_input_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> list[Record]:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            if Path(path := input_path(data_dir, table_name)).exists():
                # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume there are no NaN values.
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{path}', can_have_nan = true)"
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ among {len(actual)} and {len(expected)} rows:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_and_sort(rows: DataFrame | Iterable[Mapping]) -> list[Record]:
    def sort_key(row: Record) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_values = [
            repr(value) for value in values if not isinstance(value, float | dict)
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in values
        ]

    rows = records(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        (
            {name: _normalize_value(name, value) for name, value in row.items()}
            for row in rows
        ),
        key=sort_key,
    )


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if column == "raw_payload" and value is not None:
        try:
            return json.loads(value, parse_constant=str)
        except ValueError:
            return value
    return value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
