"""Compare rows in sorted, bounded-size tiles and group linked rows into connected components."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.graphs import connected_components
from barforge.runtime import materialize_with_count

LINKS_PER_TASK = 1_000_000
_BATCHES_PER_FOREST = 128


def compare_tiles(
    tiled_df: DataFrame,
    tile_pairs: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the rows of each pair of tiles. ``first`` and ``second`` may refer to the same tile."""
    exploded_pairs = tile_pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("first", "second")))
    )
    return (
        tiled_df.join(exploded_pairs, [*group_cols, "tile"])
        .groupBy(*group_cols, "first", "second")
        .applyInArrow(compare, schema)
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find in place. On entry and exit, ``roots`` maps each node to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node of the (``node``, ``root``) edges to the smallest node in its component, omitting self-mappings.

    Each task first contracts its edges into star graphs, so the distributed algorithm needs fewer iterations.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_FOREST)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            union_sets(roots, *node_indices.reshape(2, -1))
            yield pa.record_batch({"parent": nodes[roots], "child": nodes})

    edges, edge_count = materialize_with_count(
        edges.filter(F.col("node") != F.col("root")).select("node", "root")
    )
    partitioned_edges = edges.repartition(max(1, ceil(edge_count / links_per_task)))
    return connected_components(
        partitioned_edges.mapInArrow(contract_edges, "parent bigint, child bigint")
    )
