"""Exact near-duplicate detection for embeddings, using tiled cosine similarity with PCA-based pruning.

Unit vectors are projected onto the principal axes, so the leading coordinates capture most of the variance. The dot
product of the remaining coordinates is at most the product of their norms (Cauchy-Schwarz). Tiles are therefore
multiplied a few axes at a time, and a vector is pruned once none of its pairs can meet the similarity threshold.
Tiles are range-partitioned on the first axis, and those too far apart on it are never compared.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rows import null_to_zero
from barforge.llm.texts import expand_ranges
from barforge.llm.tiles import compare_tiles, union_sets, find_connected_components
from barforge.operators.matrices import chunks
from barforge.operators.skew import assign_bounded_tiles
from barforge.runtime import materialize, materialize_with_metrics

MIN_COSINE = 0.98
TILE_ROWS = 4096

# PCA uses at most this many leading dimensions. The rest count towards the residual norm, so results stay exact.
_MAX_AXES = 1024
_INITIAL_AXES = 16
# Approximate limit on the values per tile, so tiles of high-dimensional vectors have fewer rows.
_MAX_TILE_VALUES = 2 << 20
_STRIP_ROWS = 256
# Pruning bounds are relaxed by far more than their rounding error; the exact cosine decides each link.
_PRUNING_TOLERANCE = 1e-6
_GROUP_KEY = ("label", "size")


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each row's ``vec_id``, degree (``n_links``) and ``component_id``, the smallest id in its connected component.

    Vectors are linked if they share a ``label`` and dimension and their double-precision cosine similarity is at
    least ``min_cosine``. A row has no links if its id, label or vector is null, or the vector is zero or contains a
    null or non-finite value. Duplicate rows count once but each appears in the output. An id must identify one vector.
    """
    vectors_df = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    vectors_df = vectors_df.withColumn("label", F.when(is_valid, F.col("label")))

    # Deduplicate identical vectors so each is compared once, under its smallest id.
    distinct_df, (max_dim,) = materialize_with_metrics(
        vectors_df.dropna(subset="label")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies"))
        .withColumn("size", F.size("embedding")),
        F.max("size"),
    )
    axes = compute_principal_axes(distinct_df, min(max_dim or 1, _MAX_AXES))
    links_df = materialize(_find_vector_links(distinct_df, axes, min_cosine, tile_rows))
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = materialize(
        distinct_df.join(degrees_df, "node", "left").join(
            find_connected_components(links_df), "node", "left"
        )
    )
    return vectors_df.join(components_df, ["label", "embedding"], "left").select(
        "vec_id",
        (null_to_zero("links") + null_to_zero(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("root", "node", "vec_id").alias("component_id"),
    )


def compute_principal_axes(vectors_df: DataFrame, num_dims: int) -> np.ndarray:
    """Run PCA on the unit vectors' first ``num_dims`` dimensions and return orthonormal columns by descending variance."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_dims + 1, num_dims + 1))
        for batch in chunks(batches, _STRIP_ROWS):
            # Append a column of ones so the Gram matrix also holds the column sums and the row count.
            points = np.column_stack(
                [
                    _unit_vector_prefixes(batch["embedding"], num_dims),
                    np.ones(batch.num_rows),
                ]
            )
            gram += points.T @ points
        nonzero_indices = np.flatnonzero(gram)
        yield pa.record_batch(
            {"cell": nonzero_indices, "moment": gram.ravel()[nonzero_indices]}
        )

    partial_moments_df = vectors_df.select("embedding").mapInArrow(
        compute_partial_moments, "cell bigint, moment double"
    )
    moments = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    gram = np.zeros((num_dims + 1, num_dims + 1))
    gram.flat[moments["cell"].to_numpy()] = moments["moment"].to_numpy()
    scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / max(
        gram[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


class Tile:
    """Vectors of equal dimension, with their projections onto the principal axes and the residual norm after each axis."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray) -> None:
        self.vectors = _rescale_rows(vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.coordinates = (
            self.vectors[:, : len(axes)]
            @ axes[: vectors.shape[1]]
            / self.norms[:, None]
        )
        self.remainders = np.sqrt(
            np.maximum(1 - np.cumsum(self.coordinates**2, axis=1), 0)
        )

    def survivors(
        self, left: np.ndarray, right: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune the row indices to those in a pair with ``left < right`` whose upper bound meets ``min_cosine``."""
        dot_products = np.zeros((len(left), len(right)))
        start = 0
        num_axes = self.coordinates.shape[1]
        while start < num_axes and dot_products.size:
            end = min(max(2 * start, _INITIAL_AXES), num_axes)
            dot_products += (
                self.coordinates[left, start:end] @ self.coordinates[right, start:end].T
            )
            upper_bounds = dot_products + np.outer(
                self.remainders[left, end - 1], self.remainders[right, end - 1]
            )
            is_candidate = (upper_bounds >= min_cosine - _PRUNING_TOLERANCE) & (
                left[:, None] < right
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            left = left[row_mask]
            right = right[column_mask]
            dot_products = dot_products[np.ix_(row_mask, column_mask)]
            start = end
        return left, right

    def links(
        self, left: np.ndarray, right: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs with ``left < right`` whose cosine similarity is at least ``min_cosine``."""
        left, right = self.survivors(left, right, min_cosine)
        cosines = (
            self.vectors[left]
            @ self.vectors[right].T
            / np.outer(self.norms[left], self.norms[right])
        )
        rows, columns = np.nonzero((cosines >= min_cosine) & (left[:, None] < right))
        return left[rows], right[columns]


def _find_vector_links(
    distinct_df: DataFrame, axes: np.ndarray, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return one row per tile pair and linked ``node``, with its ``links`` count and union-find ``root`` in that pair."""
    broadcast_axes = distinct_df.sparkSession.sparkContext.broadcast(axes)
    first_axis = axes[:, 0].copy()

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + _STRIP_ROWS]
            for start in range(0, len(vectors), _STRIP_ROWS)
        )
        return pa.array(
            np.concatenate(
                [
                    _unit_vector_prefixes(batch, len(first_axis)) @ first_axis
                    for batch in batches
                ]
            )
        )

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tile_ids, nodes, copy_counts = (
            table[name].to_numpy() for name in ("tile", "node", "copies")
        )
        combined_tile = Tile(
            _to_padded_matrix(table["embedding"]), broadcast_axes.value
        )
        left_rows = np.flatnonzero(tile_ids == tile_ids[0])
        right_rows = np.flatnonzero(tile_ids == tile_ids[-1])
        roots = np.arange(table.num_rows)
        link_counts = np.zeros(table.num_rows, np.int64)
        for start in range(0, len(left_rows), _STRIP_ROWS):
            left, right = combined_tile.links(
                left_rows[start : start + _STRIP_ROWS],
                right_rows[right_rows > start],
                min_cosine,
            )
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_sets(roots, left, right)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    tile_size = F.least(F.lit(tile_rows), F.ceil(_MAX_TILE_VALUES / F.col("size")))
    tiled_df = assign_bounded_tiles(
        distinct_df.withColumn("lead", project_onto_first_axis("embedding")),
        _GROUP_KEY,
        ["lead", "node"],
        tile_size,
    )
    tile_bounds_df = tiled_df.groupBy(*_GROUP_KEY, "tile").agg(
        F.min("lead").alias("low"), F.max("lead").alias("high")
    )
    is_within_range = (
        F.col("b.low") - F.col("a.high")
        <= sqrt(2 - 2 * min_cosine) + _PRUNING_TOLERANCE
    )
    tile_pairs_df = (
        tile_bounds_df.alias("a")
        .join(tile_bounds_df.alias("b"), list(_GROUP_KEY))
        .filter((F.col("a.tile") <= F.col("b.tile")) & is_within_range)
        .select(
            *_GROUP_KEY, F.col("a.tile").alias("first"), F.col("b.tile").alias("second")
        )
    )
    return compare_tiles(
        tiled_df.drop("lead"),
        tile_pairs_df,
        _GROUP_KEY,
        compare_tile_pair,
        "node bigint, root bigint, links bigint",
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert the vectors to a zero-padded float64 matrix with one row per vector."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), min_width)))
    matrix[expand_ranges(np.zeros_like(sizes), sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vector_prefixes(vectors: pa.Array, num_dims: int) -> np.ndarray:
    matrix = _rescale_rows(_to_padded_matrix(vectors, num_dims))
    return matrix[:, :num_dims] / np.linalg.norm(matrix, axis=1, keepdims=True)
