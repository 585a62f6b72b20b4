"""Definitions of the warehouse tables shared by all jobs."""

import uuid
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from barforge.monitoring.alerts import get_alert_outbox, get_run_outbox
from barforge.monitoring.run_events import get_run_event_log
from barforge.operators.reach import MONTHLY_COUNTS_SCHEMA
from barforge.runtime import new_scratch_path
from barforge.schemas import BAR_KEY, PUBLISHED_SCHEMA, RAW_SCHEMA, SNAPSHOT_SCHEMA
from barforge.sources.catalog import follow_table
from barforge.sources.filesystem import exists, get_size_bytes
from barforge.sources.inputs import input_path
from barforge.sources.tables import (
    BY_TRADE_MONTH,
    StoredTable,
    by_month_and_symbol,
    by_utc_month,
    get_partition_bucket_count,
)

DEFAULT_NAME = "market"
# Target size of one symbol bucket. Spread over a few years of monthly partitions, this gives reasonably sized files.
BUCKET_BYTES = 1 << 30
# Sorting this many audit results takes about 100 MB, even though their shuffle size is only a few MB.
VERDICTS_PER_TASK = 500_000

_BAR_TABLES = ("raw_bars", "published_bars")
_RUN_FIELDS = "run_id bigint, triggered_at timestamp"
_PASS_FIELDS = f"{_RUN_FIELDS}, pass_no int"
_WINDOW_FIELDS = "start_date date, end_date date"
_FILE_FIELDS = "file_id bigint, received_at timestamp, scope string"
_CHECK_RESULT_FIELDS = (
    "rule_name string, row_count bigint, unexpected_count bigint, success boolean"
)
_RULE_RESULT_FIELDS = f"run_name string, {_CHECK_RESULT_FIELDS}"

LOAD_LOG_SCHEMA = f"{_RUN_FIELDS}, effective_at timestamp, symbol string, {_WINDOW_FIELDS}, loaded_rows bigint, refused boolean"
RUN_LOG_SCHEMA = f"{_PASS_FIELDS}, desk string, status string, failed_rules string, loaded_rows bigint, published_rows bigint"
RUN_AUDITS_SCHEMA = f"{_PASS_FIELDS}, {_RULE_RESULT_FIELDS}"
PUBLISH_LOG_SCHEMA = f"{_RUN_FIELDS}, {_WINDOW_FIELDS}, raw_rows bigint"
BATCH_LOG_SCHEMA = f"""
    batch_id bigint, symbol string, {_WINDOW_FIELDS}, submitted_at timestamp, status string, inserted_rows bigint,
    is_loaded boolean, is_published boolean"""
FILE_LOG_SCHEMA = f"{_FILE_FIELDS}, symbol string, {_WINDOW_FIELDS}, status string, reason string, loaded_rows bigint"
FILE_AUDITS_SCHEMA = f"{_FILE_FIELDS}, {_CHECK_RESULT_FIELDS}"
MODEL_TESTS_SCHEMA = "run_name string, model string, test_name string, target string, failures bigint, success boolean"


class Warehouse:
    """The tables stored under one ``location``. All state lives in storage; this object only references it.

    ``raw`` holds unvalidated vendor data, and ``published`` is the source for the models. Both can be
    initialized from existing Parquet data, which is never modified. ``name`` prefixes the catalog namespaces.

    Their monthly partitions are split into ``symbol_buckets``, so loading a symbol rewrites only its bucket. A table
    keeps the bucket count of its first write, which by default is derived from the size of its initial data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str = DEFAULT_NAME,
        initial_raw: str | None = None,
        initial_published: str | None = None,
        symbol_buckets: int | None = None,
    ):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(
                f"A warehouse name may hold only letters, digits and underscores, not {name!r}."
            )
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.name = name

        def make_table(folder: str, *args, **kwargs) -> StoredTable:
            return StoredTable(spark, f"{self.location}/{folder}", *args, **kwargs)

        def make_bar_table(
            folder: str, schema: StructType, initial_path: str | None, **kwargs
        ) -> StoredTable:
            if partitions := list(
                make_table(folder, schema, BAR_KEY).current().folders
            ):
                num_buckets = get_partition_bucket_count(partitions[0])
            else:
                num_buckets = symbol_buckets or 1 + (
                    get_size_bytes(spark, initial_path) // BUCKET_BYTES
                    if initial_path
                    else 0
                )
            return make_table(
                folder,
                schema,
                BAR_KEY,
                by_month_and_symbol(num_buckets),
                initial_path,
                constrained=True,
                **kwargs,
            )

        sync_catalog = partial(follow_table, f"{self.namespace('published')}.bars")
        self.raw = make_bar_table("raw_bars", RAW_SCHEMA, initial_raw)
        self.published = make_bar_table(
            "published_bars",
            PUBLISHED_SCHEMA,
            initial_published,
            after_write=sync_catalog,
        )
        self.census = make_table(
            "published_census", MONTHLY_COUNTS_SCHEMA, BAR_KEY, BY_TRADE_MONTH
        )
        self.snapshot = make_table(
            "daily_snapshot", SNAPSHOT_SCHEMA, BAR_KEY, BY_TRADE_MONTH
        )

        # A run in the load log has started writing; a run in the run log has finished.
        by_run_month = by_utc_month("triggered_at")
        self.load_log = make_table(
            "load_log", LOAD_LOG_SCHEMA, ("run_id", "symbol"), by_run_month
        )
        self.run_log = make_table(
            "run_log", RUN_LOG_SCHEMA, ("run_id", "pass_no"), by_run_month
        )
        audit_key = ("run_id", "pass_no", "rule_name")
        self.run_audits = make_table(
            "run_audits",
            RUN_AUDITS_SCHEMA,
            audit_key,
            by_run_month,
            task_rows=VERDICTS_PER_TASK,
        )
        self.publish_log = make_table(
            "publish_log", PUBLISH_LOG_SCHEMA, ("run_id",), by_run_month
        )
        self.batch_log = make_table(
            "batch_log", BATCH_LOG_SCHEMA, ("batch_id",), by_utc_month("submitted_at")
        )
        file_key = ("file_id", "received_at", "scope")
        by_file_month = by_utc_month("received_at")
        self.file_log = make_table("file_log", FILE_LOG_SCHEMA, file_key, by_file_month)
        self.file_audits = make_table(
            "file_audits", FILE_AUDITS_SCHEMA, file_key, by_file_month
        )
        self.table_audits = make_table(
            "table_audits", _RULE_RESULT_FIELDS, ("run_name",)
        )
        self.model_tests = make_table("model_tests", MODEL_TESTS_SCHEMA, ("run_name",))
        self.alerts = get_run_outbox(spark, f"{self.location}/run_alerts")
        self.job_alerts = get_alert_outbox(spark, f"{self.location}/job_alerts")
        self.run_events = get_run_event_log(spark, f"{self.location}/run_events")

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def superseded_folders(self) -> list[str]:
        """Return the folders that are no longer referenced by any table."""
        tables = [
            table for table in vars(self).values() if isinstance(table, StoredTable)
        ]
        return [folder for table in tables for folder in table.superseded_folders()]


def open_warehouse(
    spark: SparkSession,
    location: str,
    data_dir: str,
    name: str = DEFAULT_NAME,
    symbol_buckets: int | None = None,
) -> Warehouse:
    """Open the warehouse at ``location``. A new one is initialized from any bar tables found in ``data_dir``."""
    paths = [input_path(data_dir, table) for table in _BAR_TABLES]
    return Warehouse(
        spark,
        location,
        name,
        *[path if exists(spark, path) else None for path in paths],
        symbol_buckets,
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None
) -> Warehouse:
    """Create a scratch warehouse, initialized from the bar tables in ``data_dir`` if given and empty otherwise."""
    initial_paths = (
        [input_path(data_dir, name) for name in _BAR_TABLES] if data_dir else []
    )
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        generate_warehouse_name(),
        *initial_paths,
    )


def generate_warehouse_name() -> str:
    """Generate a unique warehouse name so that catalog namespaces do not collide."""
    return f"{DEFAULT_NAME}_{uuid.uuid4().hex[:12]}"
