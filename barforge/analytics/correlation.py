"""Pairwise correlations between the return series in a group, computed over each pair's common dates.

A self-join on date would produce one row per pair and day. Instead, each group is sorted by first date and
split into blocks of bounded size. A task processes one *tile* (a block paired with itself or another block)
using a few matrix multiplications. Block pairs with too little date overlap are pruned. Tasks emit only result
rows, and larger groups scale out across more tiles.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import null_to_zero
from barforge.operators.graphs import connected_components
from barforge.operators.instruments import listed
from barforge.operators.matrices import to_dense_matrix, shared_days
from barforge.operators.series import (
    compute_clipped_log_returns,
    collect_series,
    compute_simple_returns,
)
from barforge.operators.skew import assign_bounded_tiles, with_group_aggregates
from barforge.runtime import materialize

SERIES_PER_BLOCK = 1024
# Below this ratio of centered to raw sum of squares, the one-pass formula suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6
_TILE_KEY = ("low_block", "high_block")


class _PairCorrelations(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray


def compute_product_correlations(
    bars: DataFrame,
    instruments: DataFrame,
    min_days: int = 20,
    block_series: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Correlate daily returns for each pair of a product's contracts with at least ``min_days`` common dates."""

    def build_pair_table(tile: pa.Table) -> pa.Table:
        pairs = _correlate_tile(tile, min_days)
        return pa.table(
            {
                "one": tile["symbol"].take(pairs.left),
                "other": tile["symbol"].take(pairs.right),
                "product": tile["product"].take(pairs.left),
                "shared_days": pairs.shared_days.astype(np.int64),
                "correlation": pa.array(pairs.correlation, from_pandas=True),
            }
        )

    series = listed(
        collect_series(compute_simple_returns(bars), "day_return"),
        instruments,
        "product",
    )
    schema = "one string, other string, product string, shared_days bigint, correlation double"
    tiles = assign_series_to_tiles(series, "product", min_days, block_series).groupBy(
        "product", *_TILE_KEY
    )
    return tiles.applyInArrow(build_pair_table, schema).select(
        F.least("one", "other").alias("symbol_a"),
        F.greatest("one", "other").alias("symbol_b"),
        "product",
        "shared_days",
        "correlation",
    )


def group_correlated_series(
    bars: DataFrame,
    instruments: DataFrame,
    threshold: float = 0.9,
    min_days: int = 60,
    block_series: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Group each commodity's continuous series into connected components of highly correlated pairs.

    Each tile emits only the degree and local component root of each series, so its output is linear in the
    number of series even when the graph is complete.
    """

    def summarize_tile_edges(tile: pa.Table) -> pa.Table:
        pairs = _correlate_tile(tile, min_days)
        left, right = (
            endpoints[pairs.correlation >= threshold]
            for endpoints in (pairs.left, pairs.right)
        )
        nodes, node_degrees = np.unique(
            np.concatenate([left, right]), return_counts=True
        )
        parents = tile["symbol"].take(
            _find_component_roots(tile.num_rows, left, right)[nodes]
        )
        return pa.table(
            {
                "child": tile["symbol"].take(nodes),
                "parent": parents,
                "links": node_degrees,
            }
        )

    continuous_symbols = instruments.where(F.col("expiry_date").isNull()).select(
        "symbol", "commodity"
    )
    series = collect_series(
        compute_clipped_log_returns(listed(bars, continuous_symbols)), "day_return"
    )
    tiles = assign_series_to_tiles(
        listed(series, continuous_symbols, "commodity"),
        "commodity",
        min_days,
        block_series,
    )
    schema = "child string, parent string, links bigint"
    edges = materialize(
        tiles.groupBy("commodity", *_TILE_KEY).applyInArrow(
            summarize_tile_edges, schema
        )
    )

    roots = connected_components(edges).select(
        F.col("node").alias("symbol"), F.col("root").alias("group_symbol")
    )
    degrees = edges.groupBy(F.col("child").alias("symbol")).agg(
        F.sum("links").alias("links")
    )
    members = (
        continuous_symbols.join(roots, "symbol", "left")
        .join(degrees, "symbol", "left")
        .withColumns(
            {
                "group_symbol": F.coalesce("group_symbol", "symbol"),
                "links": null_to_zero("links"),
            }
        )
    )
    members_with_size = with_group_aggregates(
        members, ["group_symbol"], F.count("*").alias("group_size")
    )
    return members_with_size.select(
        "symbol", "commodity", "group_symbol", "group_size", "links"
    )


def assign_series_to_tiles(
    series: DataFrame, group_col: str, min_days: int, block_series: int
) -> DataFrame:
    """Return one row per series and tile. Each pair in a group with ``min_days`` common dates maps to one tile."""
    series = materialize(series.where(F.size("days") >= min_days))
    date_ranges = series.select(
        group_col,
        "symbol",
        F.array_min("days").alias("first"),
        F.array_max("days").alias("last"),
    )
    block_assignments = assign_bounded_tiles(
        date_ranges, [group_col], ["first", "last", "symbol"], block_series
    ).withColumnRenamed("tile", "block")
    blocks = block_assignments.groupBy(group_col, "block").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.count("*").alias("size"),
    )
    overlap_days = (
        F.least("own.last", "other.last") - F.greatest("own.first", "other.first") + 1
    )
    block_pairs = (
        blocks.alias("own")
        .join(blocks.alias("other"), group_col)
        .where(
            (overlap_days >= min_days)
            & ((F.col("own.block") != F.col("other.block")) | (F.col("own.size") > 1))
        )
        .select(group_col, "own.block", F.col("other.block").alias("partner"))
    )
    tile_assignments = (
        block_assignments.select(group_col, "symbol", "block")
        .join(block_pairs, [group_col, "block"])
        .drop(group_col)
    )
    tile_key_columns = dict(
        zip(_TILE_KEY, (F.least("block", "partner"), F.greatest("block", "partner")))
    )
    return series.join(tile_assignments, "symbol").withColumns(tile_key_columns)


def _correlate_tile(tile: pa.Table, min_days: int) -> _PairCorrelations:
    """Correlate pairs with at least ``min_days`` common dates, by row index. A constant series yields NaN."""
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    block_ids = tile["block"].to_numpy()
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    values = to_dense_matrix(tile, shared_days(tile), missing=np.nan)
    valid_mask = np.isfinite(values).astype(float)
    zero_filled = np.nan_to_num(values)
    x = zero_filled[left]
    y = zero_filled[right]
    mask_x = valid_mask[left]
    mask_y = valid_mask[right]

    overlap_counts = mask_x @ mask_y.T
    rows, columns = np.nonzero(
        np.triu(overlap_counts >= min_days, 1)
        if low_block == high_block
        else overlap_counts >= min_days
    )
    num_days = overlap_counts[rows, columns]

    def pairwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a @ b.T)[rows, columns]

    sum_x = pairwise_dot(x, mask_y)
    sum_y = pairwise_dot(mask_x, y)
    sum_xx = pairwise_dot(x * x, mask_y)
    sum_yy = pairwise_dot(mask_x, y * y)
    sum_xy = pairwise_dot(x, y)
    centered_xx = sum_xx - sum_x**2 / num_days
    centered_yy = sum_yy - sum_y**2 / num_days
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (sum_xy - sum_x * sum_y / num_days) / np.sqrt(
            centered_xx * centered_yy
        )
    for pair_idx in np.flatnonzero(
        (centered_xx < _CANCELLATION_THRESHOLD * sum_xx)
        | (centered_yy < _CANCELLATION_THRESHOLD * sum_yy)
    ):
        correlation[pair_idx] = _stable_correlation(
            values[[left[rows[pair_idx]], right[columns[pair_idx]]]]
        )
    return _PairCorrelations(
        left[rows], right[columns], num_days, np.clip(correlation, -1, 1)
    )


def _stable_correlation(series_pair: np.ndarray) -> float:
    common_values = series_pair[:, np.isfinite(series_pair).all(axis=0)]
    return (
        np.corrcoef(common_values)[0, 1]
        if np.ptp(common_values, axis=1).all()
        else np.nan
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given edges from ``left`` to ``right``."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        min_labels = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, min_labels)
        np.minimum.at(labels, right, min_labels)
        labels = labels[labels]
    return labels
