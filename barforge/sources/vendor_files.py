"""Readers for the vendor's CSV, JSON Lines and Parquet downloads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.functions.dates import parse_date_prefix
from barforge.functions.numbers import truncate_volume
from barforge.functions.payloads import parse_json_object
from barforge.functions.rows import alias_columns, explode_records
from barforge.operators.normalize import normalize_vendor_bars
from barforge.operators.scopes import Scope
from barforge.operators.skew import broadcast_if_small
from barforge.runtime import materialize, materialize_with_metrics
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS, VENDOR_FIELDS

# The header of a standard CSV download.
EXPECTED_FIELDS = ("Date", "Open", "High", "Low", "Close", "Adj Close", "Volume")

FEED_COLUMNS = """
    symbol string, Date string, Datetime string, Open double, High double, Low double, Close double, Volume double"""
FEED_FORMATS = ("csv", "json", "parquet")

_HEADER_LINE_PATTERN = r'(?:^|,)"?Date(?:time)?"?(?:,|$)'
_LINE_END_PATTERN = r"\r?\n"
_NUMERIC_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)
_NULL_MARKERS = ("", "NaN")


def scan_feed(
    spark: SparkSession, path: str, file_format: str, scope: Scope | None = None
) -> DataFrame:
    """Read normalized bars from bulk files of any size. Malformed values raise an error.

    Columns are resolved by name in each file: those not in ``FEED_COLUMNS`` are ignored and missing ones are null.
    """
    if file_format not in FEED_FORMATS:
        raise ValueError(
            f"Unsupported feed format {file_format!r}; use one of {FEED_FORMATS}."
        )
    if file_format == "csv":
        raw_df = _scan_csv(spark, path)
    else:
        raw_df = (
            spark.read.format(file_format)
            .schema(FEED_COLUMNS)
            .option("mode", "FAILFAST")
            .load(path)
        )
    bars_df = normalize_vendor_bars(
        raw_df.withColumn("Date", F.coalesce("Date", "Datetime"))
    )
    return bars_df.filter(scope.contains()) if scope else bars_df


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of small ``symbol=<symbol>/<name>.<format>`` downloads, one row per file with its full text."""
    return (
        spark.read.schema("value string, symbol string")
        .text(path, wholetext=True)
        .select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            "symbol",
            F.substring_index("_metadata.file_name", ".", -1).alias("file_format"),
            F.col("value").alias("file_text"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )


@dataclass(frozen=True)
class ParsedFiles:
    """Bars from the accepted files, and one row per rejected file with its first malformed value."""

    bars: DataFrame
    rejected: DataFrame


def parse_downloads(files_df: DataFrame) -> ParsedFiles:
    """Parse downloads with varying layouts into a common schema.

    Lines without a date, such as a second header, are skipped. If any measure is neither numeric nor empty,
    the whole file is considered unreliable and rejected.
    """
    cells_df = _parse_csv_cells(files_df).unionByName(_parse_jsonl_cells(files_df))
    numeric_exprs = {
        name: F.when(
            F.col(name).rlike(_NUMERIC_PATTERN), F.col(name).try_cast("double")
        )
        for name in MEASURE_COLUMNS
    }
    malformed_values = [
        F.when(
            numeric_exprs[name].isNull() & ~F.col(name).isin(*_NULL_MARKERS),
            F.col(name),
        )
        for name in MEASURE_COLUMNS
    ]
    # Filter after materializing so that predicate pushdown does not parse every line a second time.
    lines_df = materialize(
        cells_df.withColumns(
            {
                "trade_date": parse_date_prefix(F.col("trade_date")),
                **{price_col: numeric_exprs[price_col] for price_col in PRICE_COLUMNS},
                "volume": F.coalesce(
                    F.col("volume").try_cast("bigint"),
                    truncate_volume(numeric_exprs["volume"]),
                ),
                "junk_value": F.coalesce(*malformed_values),
            }
        )
    ).filter(F.col("trade_date").isNotNull())
    rejected_df = (
        lines_df.filter(F.col("junk_value").isNotNull())
        .groupBy("file_id", "symbol")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("junk_value", "line_no").alias("junk_value"),
        )
    )
    bars_df = lines_df.join(rejected_df, "file_id", "left_anti").select(
        "file_id", *BAR_KEY, *MEASURE_COLUMNS
    )
    return ParsedFiles(bars_df, rejected_df)


def detect_header_drift(
    files_df: DataFrame, expected_fields: tuple[str, ...] = EXPECTED_FIELDS
) -> DataFrame:
    """Report schema drift in CSV headers, with one row per file and 'missing' or 'unexpected' field."""
    actual = F.col("fields")
    expected = F.lit(list(expected_fields))
    normalized_fields = F.array_append(F.array_remove(actual, "Datetime"), "Date")
    uses_datetime = F.array_contains(actual, "Datetime") & ~F.array_contains(
        actual, "Date"
    )
    differences = [
        {"drift": "missing", "names": F.array_except(expected, actual)},
        {"drift": "unexpected", "names": F.array_except(actual, expected)},
    ]
    return (
        files_df.filter(F.col("file_format") == "csv")
        .withColumn("fields", F.array_remove(_parse_header(), ""))
        .withColumn(
            "fields", F.when(uses_datetime, normalized_fields).otherwise(actual)
        )
        .select("file_id", "symbol", "received_at", explode_records(differences))
        .select(
            "file_id",
            F.explode("names").alias("field_name"),
            "drift",
            "symbol",
            "received_at",
        )
    )


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed columns as strings.

    Spark's CSV reader applies one schema to all files, so each line is joined to its own file's header instead.
    """
    column_names = StructType.fromDDL(FEED_COLUMNS).names
    lines_df = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"), "value"
    )
    is_header = F.col("value").contains("Date") & F.col("value").rlike(
        _HEADER_LINE_PATTERN
    )
    header = F.split(F.translate(F.min("value"), '"', ""), ",")
    column_indexes = F.struct(
        *[
            (F.array_position(header, name) - 1).cast("int").alias(name)
            for name in column_names
        ]
    )
    layouts_df, (num_files, max_columns) = materialize_with_metrics(
        lines_df.filter(is_header)
        .groupBy("file_id")
        .agg(column_indexes.alias("places"), F.size(header).alias("width")),
        F.count("*"),
        F.max("width"),
    )
    cell_cols = [f"cell_{index}" for index in range(max_columns or 1)]
    parsed_line = F.from_csv(
        "value",
        ", ".join(f"{cell_col} string" for cell_col in cell_cols),
        {"escape": '"'},
    )
    return (
        lines_df.filter(~is_header)
        .join(broadcast_if_small(layouts_df, num_files), "file_id", "left")
        .withColumn(
            "places",
            F.coalesce(
                "places",
                F.raise_error("A CSV feed has no header with Date or Datetime."),
            ),
        )
        .select("places", F.inline(F.array(parsed_line)))
        .select(
            *[
                F.get(F.array(*cell_cols), F.col("places")[name]).alias(name)
                for name in column_names
            ]
        )
    )


def _parse_header() -> Column:
    first_line = F.split(F.coalesce("file_text", F.lit("")), _LINE_END_PATTERN, 2)[0]
    return F.split(first_line, ",")


def _explode_lines(files_df: DataFrame, *extra_cols: Column) -> DataFrame:
    projected_df = files_df.select("file_id", "symbol", "file_text", *extra_cols)
    return (
        projected_df.select(
            "*",
            F.posexplode(F.split("file_text", _LINE_END_PATTERN)).alias(
                "line_no", "line"
            ),
        )
        .withColumn("line_no", F.col("line_no") + 1)
        .drop("file_text")
    )


def _parse_csv_cells(files_df: DataFrame) -> DataFrame:
    # Resolve column indexes once per file, so each line carries six integers instead of the whole header.
    def get_column_index(field: str) -> Column:
        return F.nullif(F.array_position("header", field), F.lit(0)).cast("int") - 1

    column_indexes = {
        "trade_date": F.coalesce(
            get_column_index("Date"), get_column_index("Datetime")
        ),
        **{
            measure: get_column_index(field) for measure, field in VENDOR_FIELDS.items()
        },
    }
    return (
        _explode_lines(
            files_df.filter(F.col("file_format") == "csv").withColumn(
                "header", _parse_header()
            ),
            *alias_columns(column_indexes),
        )
        .filter(F.col("line_no") > 1)
        .withColumn("cells", F.split("line", ","))
        .select(
            "file_id",
            "symbol",
            "line_no",
            *[F.get("cells", name).alias(name) for name in column_indexes],
        )
    )


def _parse_jsonl_cells(files_df: DataFrame) -> DataFrame:
    record = F.col("members")
    column_exprs = {
        "trade_date": F.when(
            F.map_contains_key(record, "Date"), record["Date"]
        ).otherwise(record["Datetime"]),
        **{measure: record[field] for measure, field in VENDOR_FIELDS.items()},
    }
    return (
        _explode_lines(files_df.filter(F.col("file_format") == "jsonl"))
        # Some writers emit unquoted NaN, which is invalid JSON. Replace it with null so the line is not dropped.
        .withColumn(
            "members",
            parse_json_object(
                F.regexp_replace("line", r":\s*NaN\b", ": null"), "string"
            ),
        ).select("file_id", "symbol", "line_no", *alias_columns(column_exprs))
    )
