"""Named queries for ingesting and exporting bars in other formats."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.normalize import (
    get_dated_deliveries,
    with_own_names,
    with_provenance,
)
from barforge.runtime import materialize, new_scratch_path, side_by_side
from barforge.schemas import BAR_KEY, MEASURE_COLUMNS, PUBLISHED_SCHEMA, RAW_SCHEMA
from barforge.sources.inputs import read_input, read_inputs
from barforge.sources.lake import (
    LAKE_FORMATS,
    export_lake,
    compute_monthly_control_totals,
    read_lake,
)
from barforge.sources.record_batches import parse_records
from barforge.sources.tables import overwrite_table
from barforge.sources.vendor_files import detect_header_drift, parse_downloads
from barforge.sources.vendor_frames import flatten_header, extract_frame_bars


def ingest_vendor_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bars from all CSV and JSON Lines downloads to one table, and the list of rejected files to another."""
    output_dir = output_dir or new_scratch_path(spark, "downloads")
    parsed = parse_downloads(read_input(spark, data_dir, "vendor_files"))
    overwrite_table(parsed.rejected, f"{output_dir}/rejected_files")
    return overwrite_table(parsed.bars, f"{output_dir}/bars")


def vendor_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that differ between each CSV download's header and the expected header."""
    return detect_header_drift(read_input(spark, data_dir, "vendor_files"))


def flatten_vendor_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ticker header level of multi-ticker downloads into rows, leaving names and values unchanged."""
    return flatten_header(read_input(spark, data_dir, "vendor_frames"))


def rename_vendor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the columns of flattened downloads to the warehouse names, without cleaning the values."""
    return with_own_names(flatten_vendor_header(spark, data_dir), keep=("frame_id",))


def flatten_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten multi-ticker downloads into one cleaned bar per ticker and date."""
    return extract_frame_bars(read_input(spark, data_dir, "vendor_frames"))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert multi-ticker downloads to raw records with source and payload columns."""
    return with_provenance(flatten_vendor_frames(spark, data_dir))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from the delivery log, single-symbol files and multi-ticker frames into one batch."""
    vendor_bars_df, files_df, frames_df = read_inputs(
        spark, data_dir, "vendor_bars", "vendor_files", "vendor_frames"
    )
    feeds = {
        "deliveries": get_dated_deliveries(vendor_bars_df)
        .select("delivery_id", *BAR_KEY, *MEASURE_COLUMNS)
        .distinct(),
        "files": parse_downloads(files_df).bars,
        "frames": extract_frame_bars(frames_df),
    }
    tagged_dfs = [
        df.select(F.lit(feed).alias("feed"), *BAR_KEY, *MEASURE_COLUMNS)
        for feed, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def apply_load_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bulk load records into typed rows with defaults applied, flagging invalid ones with a rejection reason."""
    return parse_records(read_input(spark, data_dir, "record_batches"))


def export_bar_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw table in every lake format, then read each export back and return its monthly control totals."""
    output_dir = output_dir or new_scratch_path(spark, "lake")
    raw_df = read_input(spark, data_dir, "raw_bars")
    side_by_side(
        spark,
        *[
            partial(export_lake, raw_df, output_dir, file_format)
            for file_format in LAKE_FORMATS
        ],
    )
    control_total_dfs = [
        compute_monthly_control_totals(
            read_lake(spark, output_dir, file_format)
        ).select(F.lit(file_format).alias("file_format"), "*")
        for file_format in LAKE_FORMATS
    ]
    return reduce(DataFrame.unionByName, control_total_dfs)
