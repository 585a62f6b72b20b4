"""Data lake exports of the raw table as Parquet, CSV and JSON Lines files, partitioned by month.

Exports use Hive-style partitioning, ``<location>/<format>/trade_month=<first day>``, so any tool can read them.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.dates import month_start
from barforge.functions.numbers import finite_or_null
from barforge.functions.rows import null_to_zero
from barforge.schemas import BAR_KEY, RAW_SCHEMA
from barforge.sources.filesystem import exists, move
from barforge.sources.tables import BY_TRADE_MONTH

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Spark's CSV defaults trim whitespace, escape with backslashes and split records on quoted newlines.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LAKE_FORMATS = {
    "parquet": ("parquet", {}),
    "csv": ("csv", {**_LOSSLESS_CSV_OPTIONS, **_TIMESTAMP_OPTIONS}),
    "jsonl": ("json", _TIMESTAMP_OPTIONS),
}


def export_lake(raw: DataFrame, location: str, file_format: str) -> None:
    """Write an export to a staging directory, then swap it in for the previous export in that format.

    The previous export is archived in ``<location>/superseded`` so that it can be restored.
    """
    (spark_format, options), spark, partition_col = (
        _get_format_config(file_format),
        raw.sparkSession,
        BY_TRADE_MONTH.name,
    )
    export_id = f"{file_format}-{uuid.uuid4().hex}"
    staging_path = f"{location}/_drafts/{export_id}"
    target_path = f"{location}/{file_format}"
    df = raw.select(*RAW_SCHEMA.names, BY_TRADE_MONTH.value().alias(partition_col))
    df = df.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, *BAR_KEY
    )
    df.write.format(spark_format).options(**options).partitionBy(partition_col).save(
        staging_path
    )
    if exists(spark, target_path):
        move(spark, target_path, f"{location}/superseded/{export_id}")
    move(spark, staging_path, target_path)


def read_lake(spark: SparkSession, location: str, file_format: str) -> DataFrame:
    """Read the current export with the declared raw schema."""
    spark_format, options = _get_format_config(file_format)
    df = (
        spark.read.format(spark_format)
        .schema(RAW_SCHEMA)
        .options(**options)
        .load(f"{location}/{file_format}")
    )
    # CSV reads empty strings as null. The raw table's string columns are non-nullable, so filling them is lossless.
    return df.select(*RAW_SCHEMA.names).fillna("")


def compute_monthly_control_totals(raw: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling an export with the raw table."""
    return raw.groupBy(month_start(F.col("trade_date")).alias("month_start")).agg(
        F.count("*").alias("bars"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if(F.col("close_price").isNull()).alias("null_closes"),
        null_to_zero(F.sum(finite_or_null(F.col("close_price")))).alias("close_sum"),
        F.sum(F.length("raw_payload")).alias("payload_chars"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _get_format_config(file_format: str) -> tuple[str, dict[str, str]]:
    if file_format not in LAKE_FORMATS:
        raise ValueError(
            f"Unsupported lake format {file_format!r}; use one of {sorted(LAKE_FORMATS)}."
        )
    return LAKE_FORMATS[file_format]
