"""Named queries on load requests, deliveries, scopes and calendars."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.defaults import (
    CALENDAR_DAYS,
    CALENDAR_END,
    LOAD_TIMESTAMP,
    REPUBLISH_SCOPE,
)
from barforge.functions.dates import parse_trimmed_date
from barforge.functions.payloads import raw_payload
from barforge.functions.rows import explode_records
from barforge.operators.batches import build_batch_bars, summarize_batches
from barforge.operators.calendars import (
    forward_fill_weekdays,
    explode_last_weekdays,
    plan_backfills,
)
from barforge.operators.instruments import join_instrument_columns, listed
from barforge.operators.normalize import (
    to_published_rows,
    clean_deliveries,
    get_dated_deliveries,
    get_load_timestamp,
    normalize_deliveries,
)
from barforge.operators.revisions import build_bar_versions
from barforge.operators.runs import (
    compute_desk_scopes,
    merge_windows,
    resolve_runs,
    build_run_windows,
)
from barforge.operators.scopes import (
    Scope,
    compute_extent,
    inside,
    merge_masks,
    month_pieces,
)
from barforge.runtime import new_scratch_path
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS
from barforge.sources.inputs import read_input, read_inputs
from barforge.sources.tables import overwrite_table


def resolve_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's inclusive date window, symbol count and validation status."""
    symbol_count = F.size("symbols").cast("bigint").alias("symbol_count")
    return _read_resolved_runs(spark, data_dir).select(
        "run_id", "start_date", "end_date", symbol_count, "status"
    )


def parse_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both date overrides of each run. Missing or invalid values parse to null."""
    overrides = (
        {"field_name": name, "typed": F.col(name)}
        for name in ("start_override", "end_override")
    )
    runs = read_input(spark, data_dir, "load_runs")
    return runs.select("run_id", explode_records(overrides)).withColumn(
        "parsed", parse_trimmed_date(F.col("typed"))
    )


def scope_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit scope per desk and day, covering all of its loads."""
    return compute_desk_scopes(_read_resolved_runs(spark, data_dir))


def merge_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the requests into a minimal set of windows per symbol, so each day is fetched once."""
    return merge_windows(build_run_windows(_read_resolved_runs(spark, data_dir)))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window and loaded row count for each run and symbol, including empty batches."""
    vendor_bars, instruments = read_inputs(
        spark, data_dir, "vendor_bars", "instruments"
    )
    windows = build_run_windows(_read_resolved_runs(spark, data_dir))
    batches = join_instrument_columns(
        summarize_batches(windows, build_batch_bars(windows, vendor_bars)),
        instruments,
        "commodity",
    )
    return batches.select(
        "run_id",
        "symbol",
        "commodity",
        "start_date",
        "end_date",
        "loaded_rows",
        "refused",
    )


def normalize_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each dated delivery to a typed raw record."""
    return normalize_deliveries(read_input(spark, data_dir, "vendor_bars"))


def to_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each delivery's trade date from its date or local time; null if it has neither."""
    return _read_cleaned_deliveries(spark, data_dir, "trade_date")


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's prices, with NaN replaced by null."""
    return _read_cleaned_deliveries(spark, data_dir, *PRICE_COLUMNS)


def clean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's volume as an integer."""
    return _read_cleaned_deliveries(spark, data_dir, "volume")


def drop_undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned deliveries that have no trade date. Duplicates and null prices are kept."""
    return get_dated_deliveries(read_input(spark, data_dir, "vendor_bars"))


def build_raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each raw bar's payload from its columns."""
    return read_input(spark, data_dir, "raw_bars").select(
        *BAR_KEY, raw_payload().alias("raw_payload")
    )


def stamp_load_time(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Convert raw bars to the published schema, with the same load timestamp on every row."""
    return to_published_rows(
        read_input(spark, data_dir, "raw_bars"), get_load_timestamp(load_time)
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every delivered version of each bar, with its validity interval."""
    versions = build_bar_versions(read_input(spark, data_dir, "vendor_bars"))
    return overwrite_table(versions, output_dir or new_scratch_path(spark, "revisions"))


def filter_date_range(
    spark: SparkSession, data_dir: str, scope: Scope = REPUBLISH_SCOPE
) -> DataFrame:
    """Return the raw bars within ``scope``."""
    return read_input(spark, data_dir, "raw_bars").filter(scope.contains())


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars that match the symbols and date window of at least one run."""
    masks = merge_masks(
        month_pieces(build_run_windows(_read_resolved_runs(spark, data_dir)))
    )
    return inside(read_input(spark, data_dir, "raw_bars"), masks)


def table_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the raw table."""
    return compute_extent(read_input(spark, data_dir, "raw_bars"))


def label_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published bars of listed symbols, with their commodity and product."""
    return listed(
        *read_inputs(spark, data_dir, "published_bars", "instruments"),
        "commodity",
        "product"
    )


def recent_trading_days(
    spark: SparkSession,
    data_dir: str,
    end: date = CALENDAR_END,
    count: int = CALENDAR_DAYS,
) -> DataFrame:
    """Return each instrument's last ``count`` weekdays up to ``end`` or its expiry, flagging the published ones."""
    instruments, published = read_inputs(
        spark, data_dir, "instruments", "published_bars"
    )
    published_keys = published.filter(F.col("trade_date") <= end).select(
        *BAR_KEY, F.lit(True).alias("is_published")
    )
    return (
        explode_last_weekdays(
            instruments, F.least(F.lit(end), F.col("expiry_date")), count
        )
        .join(published_keys, list(BAR_KEY), "left")
        .select(
            *BAR_KEY, "day_no", F.col("is_published").isNotNull().alias("is_published")
        )
    )


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekday gaps in each published series and count the days that can be backfilled from raw."""
    return plan_backfills(*read_inputs(spark, data_dir, "published_bars", "raw_bars"))


def fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each published series to a full weekday calendar, forward-filling the close."""
    return forward_fill_weekdays(read_input(spark, data_dir, "published_bars"))


def _read_resolved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_runs(read_input(spark, data_dir, "load_runs"))


def _read_cleaned_deliveries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        clean_deliveries(read_input(spark, data_dir, "vendor_bars"))
        .select("delivery_id", *columns)
        .distinct()
    )
