"""Pack documents into training sequences using sum-of-squares bin packing.

Each piece is assigned to the open sequence that minimizes the sum, over all gap sizes (remaining capacities), of
the squared number of open sequences with that gap (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006). This keeps many gap sizes available, so later pieces can fit exactly. Since all pieces are known
in advance, they are processed longest first, and a new sequence is opened only when a piece fits in no open one.

Pieces are hash-partitioned into shards that are packed independently. Each shard wastes about half a sequence.
Token ids that fit in 16 bits are shuffled as 16-bit integers.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.documents import with_small_arrow_batches
from barforge.llm.texts import expand_ranges, lengths_to_offsets
from barforge.llm.tokenizing import TokenizerFile

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_TYPE = np.dtype("<u4")
_SHORT_ID_TYPE = np.dtype("<u2")
_NO_GAP_SENTINEL = 1 << 30


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 4096,
    documents_per_shard: int = 4096,
) -> DataFrame:
    """Return one row per piece from ``tokenize_into_pieces``, with its ``sequence_id`` and ``offset`` in that sequence.

    Sequences are contiguous and hold at most ``capacity`` tokens. Every input row is packed, including duplicates
    and rows with a null ``doc_id``. Pieces of equal length are processed in ``doc_id`` order, and ties between
    gaps go to the tightest fit, so the result does not depend on how the input is partitioned.
    """
    num_shards = max(1, ceil(docs.count() / documents_per_shard))

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = open_sequences = None
        for batch in batches:
            sequence_indices, offsets = np.empty((2, batch.num_rows), np.int64)
            for i, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    open_sequences = OpenSequences(capacity)
                sequence_indices[i], offsets[i] = open_sequences.place(length)
            sequence_ids = pa.array(
                sequence_indices * num_shards + batch["shard"].to_numpy()
            )
            output_batch = batch.drop_columns(["ids", "shard"]).append_column(
                "ids", _widen_token_ids(batch)
            )
            yield output_batch.append_column("sequence_id", sequence_ids).append_column(
                "offset", pa.array(offsets)
            )

    return (
        tokenize_into_pieces(docs, tokenizer, end_id, capacity, compact=True)
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards)).cast(
                "int"
            ),
        )
        # Hash partitioning on so few keys would cause skew, giving some tasks several shards and others none.
        .repartitionById(
            min(
                num_shards,
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
            "shard",
        )
        .sortWithinPartitions("shard", F.desc("length"), "doc_id", "piece")
        .mapInArrow(
            assign_sequences, f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"
        )
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int,
    compact: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split every ``capacity`` tokens. Null or empty text gives just ``end_id``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in tokens, and its ``ids`` as
    little-endian uint32. With ``compact``, a piece's ids may be uint16; infer the width from their size in bytes.
    """
    load_encoder = tokenizer.share(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder()
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids in encoder.encode(batch["text"]):
                yield _pieces(
                    doc_ids[: len(token_ids)], token_ids, end_id, capacity, compact
                )
                doc_ids = doc_ids[len(token_ids) :]

    return (
        with_small_arrow_batches(docs)
        .select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(tokenize_batches, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return grouped_df.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


class OpenSequences:
    """Tracks a shard's partially filled sequences, indexed by gap size (remaining capacity)."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.opened = capacity, 0
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a sequence is removed from or added to each gap size.
        self._on_leaving = np.full(capacity, _NO_GAP_SENTINEL, np.int32)
        self._on_reaching = np.ones(capacity, np.int32)
        self._on_reaching[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence, and return the sequence index and the piece's offset within it."""
        cost_deltas = (
            self._on_leaving[length:] + self._on_reaching[: self.capacity - length]
        )
        gap = length + int(cost_deltas.argmin()) if len(cost_deltas) else self.capacity
        if self._by_gap[gap]:
            sequence_index = self._by_gap[gap].pop()
            self._recount(gap)
        else:
            sequence_index, gap = self.opened, self.capacity
            self.opened += 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_index)
            self._recount(gap - length)
        return sequence_index, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._by_gap[gap])
        self._on_leaving[gap] = 1 - 2 * count if count else _NO_GAP_SENTINEL
        self._on_reaching[gap] = 1 + 2 * count


def _pieces(
    doc_ids: pa.Array,
    token_ids: pa.ListArray,
    end_id: int,
    capacity: int,
    compact: bool,
) -> pa.RecordBatch:
    doc_offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), doc_offsets[1:], end_id).astype(
        _ID_TYPE
    )
    if compact and tokens.max(initial=0) <= np.iinfo(_SHORT_ID_TYPE).max:
        tokens = tokens.astype(_SHORT_ID_TYPE)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    doc_lengths = np.diff(doc_offsets)
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
    )
    starts = piece_indices * capacity
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(tokens))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": np.diff(piece_offsets),
            "ids": _to_binary_array(tokens, piece_offsets),
        }
    )


def _widen_token_ids(pieces: pa.RecordBatch) -> pa.Array:
    lengths = pieces["length"].to_numpy()
    token_arrays = [
        np.frombuffer(
            id_bytes,
            _ID_TYPE if len(id_bytes) == length * _ID_TYPE.itemsize else _SHORT_ID_TYPE,
        )
        for id_bytes, length in zip(pieces["ids"].to_pylist(), lengths.tolist())
    ]
    return _to_binary_array(
        np.concatenate([np.empty(0, _ID_TYPE), *token_arrays], dtype=_ID_TYPE),
        lengths_to_offsets(lengths),
    )


def _to_binary_array(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * tokens.itemsize).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
