"""Approximate nearest-neighbour search over all return series, using random-hyperplane LSH.

Each *trial* sorts all series by a signature from 64 random hyperplanes, which places similar series close together,
and compares the series within each bounded-size bucket. There are no centroids to train or broadcast.
The number of trials needed depends on the data, so they continue until the second half changes few neighbours.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.matrices import chunks, to_dense_matrix, points, shared_days
from barforge.operators.series import (
    compute_clipped_log_returns,
    has_enough_returns,
    collect_series,
)
from barforge.operators.skew import assign_bounded_tiles
from barforge.runtime import materialize_with_count, materialize_with_metrics

SERIES_PER_BLOCK = 2048
TRIALS_PER_PASS = 4

_NUM_HYPERPLANES = 64
# Similarities equal to this many digits count as ties, since the same pair may round differently in another bucket.
_ROUNDING_DIGITS = 10
_MATCH_SCHEMA = "symbol string, neighbour string, similarity double, trial bigint"


def find_similar_series(
    bars_df: DataFrame,
    top_k: int = 5,
    min_returns: int = 60,
    convergence_threshold: float = 0.85,
    block_series: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Find each symbol's ``top_k`` nearest neighbours by cosine similarity of returns.

    The search stops once the fraction of neighbours found in the first half of the trials reaches
    ``convergence_threshold``.
    """
    series_df, series_count = materialize_with_count(
        _normalize_series(bars_df, min_returns)
    )
    top_matches_df = bars_df.sparkSession.createDataFrame(
        [], f"{_MATCH_SCHEMA}, place int"
    )
    expected_count = series_count * min(top_k, series_count - 1)
    for pass_number in count(1) if expected_count else ():
        trials = range(
            (pass_number - 1) * TRIALS_PER_PASS, pass_number * TRIALS_PER_PASS
        )
        matches_df = top_matches_df.drop("place").unionByName(
            _search_buckets(series_df, trials, top_k, block_series)
        )
        metrics = F.count("*"), F.count_if(F.col("trial") < trials.stop // 2)
        top_matches_df, (match_count, early_match_count) = materialize_with_metrics(
            _top_matches_per_symbol(matches_df, top_k), *metrics
        )
        if (
            match_count == expected_count
            and early_match_count >= convergence_threshold * expected_count
        ):
            break
    return top_matches_df.select("symbol", "place", "neighbour", "similarity")


def _normalize_series(bars_df: DataFrame, min_returns: int) -> DataFrame:
    day_return = F.col("day_return")
    l2_norm = F.sqrt(F.sum(day_return * day_return).over(Window.partitionBy("symbol")))
    normalized_df = compute_clipped_log_returns(bars_df).withColumn(
        "day_return", F.try_divide(day_return, l2_norm)
    )
    return collect_series(normalized_df, "day_return").filter(
        has_enough_returns(min_returns)
    )


def _search_buckets(
    series_df: DataFrame, trials: range, top_k: int, block_series: int
) -> DataFrame:
    """Return each series' ``top_k`` matches within its bucket for every trial."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, SERIES_PER_BLOCK):
            calendar = np.unique(points(chunk)[1])
            # Seeding by date gives every task the same hyperplanes without needing a shared calendar.
            rngs = [
                np.random.default_rng([trials.start, day])
                for day in calendar.view(np.uint32)
            ]
            normals = np.array(
                [rng.normal(size=len(trials) * _NUM_HYPERPLANES) for rng in rngs]
            )
            signatures = np.packbits(
                to_dense_matrix(chunk, calendar, missing=0.0) @ normals > 0
            ).view(np.int64)
            symbols = chunk["symbol"].take(
                np.repeat(np.arange(chunk.num_rows), len(trials))
            )
            yield pa.record_batch(
                {
                    "symbol": symbols,
                    "trial": np.tile(trials, chunk.num_rows),
                    "sides": signatures,
                }
            )

    def find_bucket_matches(bucket: pa.Table) -> pa.Table:
        vectors = to_dense_matrix(bucket, shared_days(bucket), missing=0.0)
        similarities = np.clip(vectors @ vectors.T, -1, 1)
        np.fill_diagonal(similarities, -np.inf)
        k = min(top_k, bucket.num_rows - 1)
        row_indices = np.repeat(np.arange(bucket.num_rows), k)
        neighbour_indices = np.argpartition(-similarities, k)[:, :k].ravel()
        pair_columns = {
            "symbol": bucket["symbol"].take(row_indices),
            "neighbour": bucket["symbol"].take(neighbour_indices),
        }
        return pa.table(
            {
                **pair_columns,
                "similarity": similarities[row_indices, neighbour_indices],
                "trial": bucket["trial"].take(row_indices),
            }
        )

    signatures_df = series_df.mapInArrow(
        compute_signatures, "symbol string, trial bigint, sides bigint"
    )
    buckets_df = assign_bounded_tiles(
        signatures_df,
        ["trial"],
        ["sides", F.xxhash64("symbol", "trial")],
        max(block_series, top_k + 1),
    )
    return (
        series_df.join(buckets_df.drop("sides"), "symbol")
        .groupBy("trial", "tile")
        .applyInArrow(find_bucket_matches, _MATCH_SCHEMA)
    )


def _top_matches_per_symbol(matches_df: DataFrame, top_k: int) -> DataFrame:
    """Deduplicate matches and keep the ``top_k`` per symbol.

    Ties go to the earlier trial, so finding another equally similar neighbour does not count as a change.
    """
    sort_keys = F.desc(F.round("similarity", _ROUNDING_DIGITS)), "trial", "neighbour"
    symbol_window = Window.partitionBy("symbol")
    return (
        matches_df.repartition("symbol")
        .groupBy("symbol", "neighbour")
        .agg(F.max("similarity").alias("similarity"), F.min("trial").alias("trial"))
        .withColumn("place", F.row_number().over(symbol_window.orderBy(*sort_keys)))
        .filter(F.col("place") <= top_k)
        .withColumn(
            "place",
            F.row_number().over(
                symbol_window.orderBy(F.desc("similarity"), "neighbour")
            ),
        )
    )
