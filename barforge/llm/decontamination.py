"""Benchmark contamination detection in training documents using suffix arrays.

Each task builds a word-level suffix array over its own documents, one shard at a time, and binary-searches it for
the suffixes of the benchmark items. Document text is never shuffled. Words are runs of ASCII letters, digits and
non-ASCII characters; only A to Z are lowercased.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.documents import with_small_arrow_batches
from barforge.llm.texts import (
    strings_from_buffers,
    expand_ranges,
    lengths_to_offsets,
    slice_by_bytes,
    get_utf8_buffers,
)
from barforge.operators.skew import broadcast_if_small
from barforge.runtime import materialize_with_count

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_MATCHES_SCHEMA = """
    doc_id bigint, text_hash bigint, n_words bigint, longest_match bigint,
    matches array<struct<start: bigint, end: bigint, item_id: string>>"""
# Sentinel token ids. Benchmark word ids start at 1, so neither sentinel matches a token on the other side.
_DOCUMENT_STOP, _ITEM_STOP = 0, -1
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where each document contains ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Returns ``doc_id``, ``n_words``, ``matches`` as word ranges (``start``, exclusive ``end``, and ``item_id`` as a
    string), ``n_hit`` (the number of words they cover), and ``longest_match``, in words, against any single item.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one scan of the documents per block.
    Null and empty texts have no words and match nothing. Duplicate rows in either table count once, a null
    ``doc_id`` is treated as a regular id, and a null ``item_id`` is reported as the empty string.
    """
    return (
        _search_blocks(
            docs, _broadcast_benchmark_blocks(benchmark, block_bytes), window
        )
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.sort_array(F.flatten(F.collect_set("matches"))).alias("matches"),
            F.max("longest_match").alias("longest_match"),
        )
        .select(
            "doc_id",
            "n_words",
            "matches",
            _count_covered_words(F.col("matches")).alias("n_hit"),
            "longest_match",
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose text has no benchmark match, even if they share a ``doc_id`` with a contaminated row.

    The first benchmark block is applied as a map-side filter, however many rows it removes. Only matches from
    the remaining blocks need an anti join.
    """
    first_block, *remaining_blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    filtered_df = with_small_arrow_batches(docs).filter(
        ~_has_match(first_block, window)
    )
    if not remaining_blocks:
        return filtered_df
    matches_df = _search_blocks(docs, remaining_blocks, window).filter(
        "longest_match > 0"
    )
    hits_df, hit_count = materialize_with_count(
        matches_df.select("doc_id", "text_hash")
    )
    join_condition = filtered_df["doc_id"].eqNullSafe(hits_df["doc_id"]) & (
        F.xxhash64(filtered_df["text"]) == hits_df["text_hash"]
    )
    return filtered_df.join(
        broadcast_if_small(hits_df, hit_count), join_condition, "left_anti"
    )


def build_suffix_array(token_ids: np.ndarray) -> np.ndarray:
    """Return positions sorted by suffix, comparing up to the first sentinel. The last token must be a sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane).
    """
    size = len(token_ids)
    suffix_array = np.argsort(token_ids)
    keys = token_ids[suffix_array]
    is_group_start = np.append(True, keys[1:] != keys[:-1]) | (keys == _DOCUMENT_STOP)
    rank = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    prefix_length = 1
    while True:
        rank[suffix_array[tied_indices]] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        tied_indices = tied_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        if not len(tied_indices):
            return suffix_array
        positions = suffix_array[tied_indices]
        keys = rank[positions] * size + rank[positions + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied_indices], keys = positions[sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        prefix_length *= 2


class _BenchmarkBlock:
    """A benchmark block encoded as token ids, with the start position of every suffix long enough to match."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words, word_counts = _split_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.symbols = np.insert(
            encoded.indices.to_numpy() + 1, np.cumsum(word_counts), _ITEM_STOP
        )
        self.windows = np.clip(word_counts, 1, window)
        starts = lengths_to_offsets(word_counts + 1)[:-1]
        self.owners, self.suffixes = expand_ranges(
            starts, starts + word_counts - self.windows + 1
        )


class _DocumentShard:
    """A suffix array over a shard of documents. Out-of-vocabulary words cannot match and are encoded as sentinels."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array) -> None:
        words, self.lengths = _split_words(texts)
        token_ids = pc.add(
            pc.index_in(words, vocabulary), pa.scalar(1, pa.int32())
        ).fill_null(_DOCUMENT_STOP)
        self.symbols = np.insert(
            token_ids.to_numpy(), np.cumsum(self.lengths), _DOCUMENT_STOP
        )
        self.bounds = lengths_to_offsets(self.lengths + 1)
        self.order = build_suffix_array(self.symbols)

    def search(
        self, items: _BenchmarkBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted item indices and positions of all matching windows, and each document's longest match.

        The search is vectorized over item suffixes: each narrows its suffix array range word by word until it is empty.
        """
        size = len(self.order)
        item_indices, suffixes = items.owners, items.suffixes
        low, high = np.zeros_like(suffixes), np.full_like(suffixes, size)
        match_lengths = np.zeros(size, np.int64)
        occurrences = [np.empty(0, np.int64)]
        depth = 0
        while len(suffixes):
            targets = items.symbols[suffixes + depth]
            low = self._first_reaching(targets, depth, low, high)
            high = self._first_reaching(targets + 1, depth, low, high)
            item_indices, suffixes, low, high = (
                values[low < high] for values in (item_indices, suffixes, low, high)
            )
            depth += 1
            match_lengths[
                self._occurrences(
                    np.zeros_like(item_indices),
                    low,
                    high,
                    items.windows[item_indices] <= depth,
                )
            ] = depth
            occurrences.append(
                self._occurrences(
                    item_indices, low, high, items.windows[item_indices] == depth
                )
            )
        return *np.divmod(
            np.sort(np.concatenate(occurrences)), size
        ), np.maximum.reduceat(match_lengths, self.bounds[:-1])

    def _first_reaching(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for its lower bound: the first suffix whose token at ``depth`` is >= the target."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[pending]
            low[pending[is_below]], high[pending[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            pending = pending[low[pending] < high[pending]]
        return low

    def _occurrences(
        self,
        item_indices: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Encode matches in the selected ranges as ``item_index * size + position``, deduplicating ranges per item."""
        size = len(self.order)
        keys, first_indices = np.unique(
            item_indices[mask] * size + low[mask], return_index=True
        )
        range_indices, suffix_indices = expand_ranges(
            keys % size, high[mask][first_indices]
        )
        return (keys - keys % size)[range_indices] + self.order[suffix_indices]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> list[Broadcast]:
    """Broadcast the distinct items in blocks of about ``block_bytes``. An empty benchmark yields one empty block."""
    items_df = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    num_blocks = ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    tables = (
        items_df.filter((block_id == i) & (F.col("text") != "")).distinct().toArrow()
        for i in range(num_blocks)
    )
    return list(map(benchmark.sparkSession.sparkContext.broadcast, tables))


def _has_match(block: Broadcast, window: int) -> Column:
    @F.arrow_udf("boolean")
    def has_match_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _BenchmarkBlock(block.value, window)
        for texts in batches:
            longest_matches = [
                _DocumentShard(chunk, items.vocabulary).search(items)[-1]
                for chunk in slice_by_bytes(texts, SHARD_BYTES)
            ]
            yield pa.array(np.concatenate(longest_matches) > 0)

    return has_match_udf("text")


def _search_blocks(docs: DataFrame, blocks: list[Broadcast], window: int) -> DataFrame:
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    return reduce(
        DataFrame.unionByName,
        [_search_block(texts_df, block, window) for block in blocks],
    )


def _search_block(texts_df: DataFrame, block: Broadcast, window: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _BenchmarkBlock(block.value, window)
        for batch in batches:
            shards = (
                _DocumentShard(chunk, items.vocabulary)
                for chunk in slice_by_bytes(batch["text"], SHARD_BYTES)
            )
            match_columns = zip(*[_find_matches(shard, items) for shard in shards])
            columns = [
                batch["doc_id"],
                batch["text_hash"],
                *map(pa.concat_arrays, match_columns),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "n_words", "longest_match", "matches"]
            )

    return with_small_arrow_batches(texts_df).mapInArrow(
        search_partition, _MATCHES_SCHEMA
    )


def _find_matches(
    shard: _DocumentShard, items: _BenchmarkBlock
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return each document's word count, longest match and ranges, merging an item's overlapping or adjacent windows."""
    item_indices, starts, longest_matches = shard.search(items)
    ends = starts + items.windows[item_indices]
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = (item_indices[1:] != item_indices[:-1]) | (
        starts[1:] > ends[:-1]
    )
    sort_order = np.argsort(starts[is_range_start], kind="stable")
    item_indices = item_indices[is_range_start][sort_order]
    starts = starts[is_range_start][sort_order]
    ends = ends[np.roll(is_range_start, -1)][sort_order]
    list_offsets = np.searchsorted(starts, shard.bounds)
    doc_starts = np.repeat(shard.bounds[:-1], np.diff(list_offsets))
    fields = [starts - doc_starts, ends - doc_starts, items.ids.take(item_indices)]
    matches = pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, ["start", "end", "item_id"])
    )
    return pa.array(shard.lengths), pa.array(longest_matches), matches


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts into a flat array of normalized words and return it with the word count of each text."""
    data, offsets = get_utf8_buffers(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, ord(" "))
        .tobytes()
        .translate(_BYTE_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = normalized != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word))
    word_counts = np.diff(
        np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets)))
    )
    return (
        strings_from_buffers(
            normalized[in_word], lengths_to_offsets(boundaries[1::2] - boundaries[::2])
        ),
        word_counts,
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match ranges, which must be sorted by start position."""

    def merge_range(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("reach")), merge_range
    )["words"]
