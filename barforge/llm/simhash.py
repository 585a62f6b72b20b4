"""Detect near-duplicate documents with SimHash and a hierarchical index in Gray code order.

Fingerprints that are adjacent in Gray order share most of their bits. Each index node stores the bits common to
all fingerprints in its subtree, so if two nodes' common bits exceed the Hamming distance threshold, every pair
beneath them is pruned (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015). The upper nodes are tiles, paired by a Spark self-join; the lower nodes are built in each task.

To keep the search local, the index is built for ``max_distance + 1`` bit rotations, each with a different block as
its prefix. Near duplicates match exactly on at least one block, so they sort close together in that rotation.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.documents import with_small_arrow_batches, exclude_documents
from barforge.llm.tiles import compare_tiles, union_sets, find_connected_components
from barforge.operators.skew import (
    broadcast_if_small,
    assign_bounded_tiles,
    with_group_aggregates,
)
from barforge.runtime import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TILE_ROWS = 65_536

_BITS = 64
_FAN_OUT = 4
_PAIRS_PER_STEP = 16_384


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Too few words form a single shingle; no words give zero.
    """
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. Null
    ids are ignored when taking the minimum, so ``component_id`` is null only if every id in the group is null.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts_df = with_small_arrow_batches(docs).select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    fingerprints_df = materialize(
        texts_df.mapInArrow(compute_fingerprints, "doc_id bigint, fingerprint bigint")
    )
    return group_fingerprints(fingerprints_df, max_distance, tile_rows)


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id`` and ``fingerprint`` rows. Equal fingerprints are indexed once."""
    nodes_df = fingerprints_df.select(F.col("fingerprint").alias("node")).distinct()
    roots_df = find_connected_components(
        _find_fingerprint_links(nodes_df, max_distance, tile_rows)
    )
    components_df = materialize(
        fingerprints_df.join(
            roots_df, fingerprints_df["fingerprint"] == roots_df["node"], "left"
        ).select(
            "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    return with_group_aggregates(
        components_df, ["root"], F.min("doc_id").alias("component_id")
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group. Rows sharing an id count as one document."""
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    doc_status_df = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(F.bool_or(is_representative).alias("stays"), F.count("*").alias("rows"))
    )
    duplicates_df, repeated_id_count = materialize_with_count(
        doc_status_df.filter("NOT stays OR rows > 1"), F.col("stays")
    )
    unique_df = exclude_documents(docs, duplicates_df)
    if not repeated_id_count:
        return unique_df
    repeated_ids_df = broadcast_if_small(
        duplicates_df.filter("stays"), repeated_id_count
    )
    repeated_rows_df = docs.join(
        repeated_ids_df,
        docs["doc_id"].eqNullSafe(repeated_ids_df["doc_id"]),
        "left_semi",
    )
    return unique_df.unionByName(repeated_rows_df.dropDuplicates(["doc_id"]))


def find_close_pairs(
    codes: np.ndarray,
    max_distance: int,
    prefix_bits: int,
    left_end: int,
    right_start: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices ``left <= right`` of unsigned codes with equal prefixes and Hamming distance within ``max_distance``.

    Only pairs with ``left < left_end`` and ``right >= right_start`` are considered. The index is traversed depth
    first, so memory use stays bounded regardless of the number of pairs.
    """
    levels = [(codes, ~codes)]
    while len(levels[-1][0]) > 1:
        group_starts = np.arange(0, len(levels[-1][0]), _FAN_OUT)
        levels.append(
            tuple(np.bitwise_and.reduceat(bits, group_starts) for bits in levels[-1])
        )
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)

    def traverse(
        level: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (ones, zeros), node_size = levels[level], _FAN_OUT**level
        in_range = (
            (left <= right)
            & (right < len(ones))
            & (left * node_size < left_end)
            & ((right + 1) * node_size > right_start)
        )
        left, right = left[in_range], right[in_range]
        differing_bits = ones[left] & zeros[right] | zeros[left] & ones[right]
        is_close = (differing_bits >> (_BITS - prefix_bits) == 0) & (
            np.bitwise_count(differing_bits) <= max_distance
        )
        left, right = left[is_close], right[is_close]
        if level == 0:
            yield left, right
            return
        for start in range(0, len(left), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            children = (
                left[chunk, None] * _FAN_OUT + left_child,
                right[chunk, None] * _FAN_OUT + right_child,
            )
            yield from traverse(level - 1, *map(np.ravel, children))

    return traverse(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))


def _find_fingerprint_links(
    nodes_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges with the same connected components as all close pairs, at most one per fingerprint and tile pair."""
    prefix_bits = _BITS // (max_distance + 1)
    rotations = F.array(
        *[
            _rotate_left(F.col("node"), rotation * prefix_bits)
            for rotation in range(max_distance + 1)
        ]
    )
    codes_df = _with_gray_rank(
        nodes_df.select("node", F.posexplode(rotations).alias("turn", "code"))
    )
    tiled_df = assign_bounded_tiles(codes_df, ["turn"], ["rank"], tile_rows)

    def find_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        tiles = table["tile"].to_numpy()
        nodes = table["node"].to_numpy()
        roots = np.arange(table.num_rows)
        tile_bounds = np.count_nonzero(tiles == tiles[0]), np.count_nonzero(
            tiles != tiles[-1]
        )
        for left, right in find_close_pairs(
            table["code"].to_numpy().view(np.uint64),
            max_distance,
            prefix_bits,
            *tile_bounds,
        ):
            union_sets(roots, left, right)
        return pa.table({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    tile_pairs_df = _candidate_tile_pairs(tiled_df, max_distance, prefix_bits)
    return compare_tiles(
        tiled_df, tile_pairs_df, ["turn"], find_edges, "node bigint, root bigint"
    )


def _candidate_tile_pairs(
    tiled_df: DataFrame, max_distance: int, prefix_bits: int
) -> DataFrame:
    """Return tile pairs that may contain a close pair. A prefix spanning several tiles is first or last in each."""
    prefix = F.shiftrightunsigned("code", _BITS - prefix_bits)
    tile_summaries_df = tiled_df.groupBy("turn", "tile").agg(
        F.bit_and("code").alias("ones"),
        F.bit_and(F.bitwise_not("code")).alias("zeros"),
        F.array_distinct(
            F.array(F.min_by(prefix, "rank"), F.max_by(prefix, "rank"))
        ).alias("lead"),
    )
    boundaries_df = tile_summaries_df.withColumn("lead", F.explode("lead"))
    return (
        boundaries_df.alias("a")
        .join(boundaries_df.alias("b"), ["turn", "lead"])
        .filter(
            f"a.tile <= b.tile AND bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance:d}"
        )
        .select("turn", F.col("a.tile").alias("first"), F.col("b.tile").alias("second"))
        .distinct()
    )


def _rotate_left(code: Column, num_bits: int) -> Column:
    return F.shiftleft(code, num_bits).bitwiseOR(
        F.shiftrightunsigned(code, -num_bits % _BITS)
    )


def _with_gray_rank(codes_df: DataFrame) -> DataFrame:
    """Add a ``rank`` column that orders rows by the position of ``code`` in the reflected Gray code sequence."""
    ranked_df = codes_df.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return ranked_df.withColumn("rank", F.col("rank").bitwiseXOR(-(1 << (_BITS - 1))))
