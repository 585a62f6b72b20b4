"""Input table schemas and readers. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from barforge.schemas import PUBLISHED_SCHEMA, RAW_SCHEMA

INPUT_SCHEMAS = {
    "raw_bars": RAW_SCHEMA,
    "published_bars": PUBLISHED_SCHEMA,
    "vendor_bars": """
        delivery_id bigint, run_id bigint, symbol string, bar_date date, bar_time string,
        open_price double, high_price double, low_price double, close_price double, adj_close double,
        volume double, fetched_at timestamp""",
    "load_runs": """
        run_id bigint, desk string, symbols array<string>, interval_start timestamp, interval_end timestamp,
        start_override string, end_override string, triggered_at timestamp""",
    "instruments": "symbol string, commodity string, product string, expiry_date date",
    "vendor_files": """
        file_id bigint, symbol string, file_format string, file_text string, received_at timestamp""",
    "vendor_frames": """
        frame_id bigint, bar_date date,
        cells array<struct<field_name: string, ticker: string, amount: double>>""",
    "record_batches": """
        batch_id bigint, symbol string, start_date date, end_date date, records array<string>,
        submitted_at timestamp""",
    "audit_rules": """
        rule_id bigint, suite string, kind string, target_column string, min_value double, max_value double,
        allowed array<string>""",
    "task_events": """
        event_id bigint, dag_name string, run_name string, logical_date timestamp, task_name string,
        attempt int, event_type string, event_time timestamp, inputs array<string>, outputs array<string>,
        error_text string""",
    "bar_reviews": "review_id bigint, symbol string, trade_date date, is_bad boolean, reviewed_at timestamp",
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]
