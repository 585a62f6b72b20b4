"""Flatten multi-ticker downloads that have a two-level (field, ticker) header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.normalize import normalize_vendor_bars
from barforge.schemas import VENDOR_FIELDS


def flatten_header(frames_df: DataFrame) -> DataFrame:
    """Return one row per input row and ticker, keeping the vendor's field names and raw values.

    Each row's cells are sorted by ticker and sliced at the ticker boundaries. This avoids a shuffle and, unlike
    scanning all cells for each ticker, stays fast on wide downloads. For duplicate cells, the first is kept.
    """
    cells = F.col("cells")
    start_offsets = F.col("starts")
    indexed_cells = F.transform(
        F.filter(cells, lambda cell: cell.ticker.isNotNull()),
        lambda cell, index: F.struct(
            cell.ticker.alias("ticker"),
            index.alias("place"),
            cell.field_name.alias("field_name"),
            cell.amount.alias("amount"),
        ),
    )
    ticker_boundaries = F.transform(
        cells,
        lambda cell, index: F.when(
            ~cell.ticker.eqNullSafe(F.get(cells, index - 1).ticker), index
        ),
    )
    cells_by_ticker = F.transform(
        start_offsets,
        lambda start, index: F.slice(
            cells,
            start + 1,
            F.coalesce(F.get(start_offsets, index + 1), F.size(cells)) - start,
        ),
    )
    return (
        frames_df.withColumn("cells", F.sort_array(indexed_cells))
        .withColumn("starts", F.array_compact(ticker_boundaries))
        .select("frame_id", "bar_date", F.explode(cells_by_ticker).alias("cells"))
        .select(
            "frame_id",
            cells[0].ticker.alias("symbol"),
            F.col("bar_date").alias("Date"),
            *[
                _get_field_value(cells, field).alias(field)
                for field in VENDOR_FIELDS.values()
            ],
        )
    )


def extract_frame_bars(frames_df: DataFrame) -> DataFrame:
    """Return one normalized bar per input row and ticker, skipping rows without a date."""
    return normalize_vendor_bars(flatten_header(frames_df), keep=("frame_id",))


def _get_field_value(cells: Column, field: str) -> Column:
    return F.get(F.filter(cells, lambda cell: cell.field_name == field), 0).amount
