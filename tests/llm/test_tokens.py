"""Test that encoding, counting and packing exactly match the tokenizer library's token IDs."""

import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from barforge.llm import queries
from barforge.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_into_pieces,
    pack_documents,
)
from barforge.llm.token_counts import count_tokens, uncased_words
from barforge.llm.tokenizing import Encoder, TokenizerFile
from tests.comparing import assert_same_rows, read_input_records, records
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents

FRAGMENTS = [
    *" \n\t\r.,'~-aZé1語🙂\u0301\u00a0\u2003\u3000\x85\x1f",
    "  ",
    "'s",
    "'ll",
    "word",
    "Σ",
    "<|endoftext|>",
]


def reference_token_ids(file_name, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_texts(encoder, texts):
    return [
        ids
        for chunk in encoder.encode(pa.array(texts, pa.string()))
        for ids in chunk.to_pylist()
    ]


@pytest.mark.parametrize(
    "file_name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_per_word_encoding_matches_full_text_encoding(file_name):
    tokenizer_file = TokenizerFile.read(file_name)
    encoder = Encoder(tokenizer_file)
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    assert encoder.encodes_by_word
    char_pair_texts = [
        " ".join(chr(first) + chr(second) for second in range(0x190))
        for first in range(0x190)
    ]
    for texts in ([""] * 5000 + EDGE_CASE_TEXTS * 2, char_pair_texts):
        assert encode_texts(encoder, texts) == reference_token_ids(file_name, texts)

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_tokenizers_with_cross_word_merges_encode_full_texts():
    tokenizer = Tokenizer.from_buffer(
        TokenizerFile.read(queries.COUNTING_TOKENIZER).content
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.enable_truncation(2)
    encoder = Encoder(
        TokenizerFile(tokenizer.to_str().encode(), is_sentencepiece=False)
    )
    assert (
        not encoder.encodes_by_word
        and len(encode_texts(encoder, ["one two three four"])[0]) == 4
    )

    sentencepiece_file = TokenizerFile.read("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_proto=sentencepiece_file.content).encode(
        ["Some  text.", ""]
    )
    assert encode_texts(Encoder(sentencepiece_file), ["Some  text.", None]) == expected


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    rows = read_input_records(corpus_dir, "documents")
    counts = map(
        len,
        reference_token_ids(queries.COUNTING_TOKENIZER, [row["text"] for row in rows]),
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": n,
            "over_limit": n > 512,
        }
        for row, n in zip(rows, counts)
    ]
    assert_same_rows(queries.document_token_counts(spark, corpus_dir), expected)


def test_only_distinct_cache_misses_are_encoded_and_cached(spark, tmp_path):
    tokenizer = TokenizerFile.read(queries.COUNTING_TOKENIZER)
    cache_path = str(tmp_path / "cache")
    assert count_tokens(documents(spark, []), tokenizer, cache_path).count() == 0
    counts_df = count_tokens(
        documents(spark, ["a b", "a b", "a b", None, ""], [1, 1, 2, None, None]),
        tokenizer,
        cache_path,
    )
    assert Counter(counts_df.select("doc_id", "n_tokens").collect()) == {
        (1, 2): 2,
        (2, 2): 1,
        (None, 0): 2,
    }
    assert spark.read.parquet(cache_path).count() == 2

    updated_docs = documents(spark, ["a b", "a b c"])
    assert collect_by_id(
        count_tokens(updated_docs, tokenizer, cache_path), "was_cached"
    ) == {0: True, 1: False}
    assert collect_by_id(
        count_tokens(updated_docs, tokenizer, cache_path).filter("was_cached"),
        "n_tokens",
    ) == {0: 2, 1: 3}
    assert spark.read.parquet(cache_path).count() == 3
    other_tokenizer = TokenizerFile.read(queries.PACKING_TOKENIZER)
    assert collect_by_id(
        count_tokens(updated_docs, other_tokenizer, cache_path), "was_cached"
    ) == {0: False, 1: False}
    assert count_tokens(
        documents(spark, [" A \n b"]), other_tokenizer, cache_path, uncased_words
    ).collect() == [(0, 6, 2, True)]


def assert_contiguous(pieces, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_packing_preserves_all_tokens_with_near_minimal_sequence_count(
    spark, corpus_dir
):
    rows = read_input_records(corpus_dir, "documents")
    expected = []
    for row, ids in zip(
        rows,
        reference_token_ids(queries.PACKING_TOKENIZER, [row["text"] for row in rows]),
    ):
        ids = np.array([*ids, 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append(
                (row["doc_id"], piece_index, start, len(piece), zlib.crc32(piece))
            )
    pieces = records(queries.packed_pieces(spark, corpus_dir))
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        assert_contiguous(pieces, 4096)
        <= ceil(sum(piece["length"] for piece in pieces) / 4096) + 1
    )


def test_sharded_packing_of_edge_case_rows_is_independent_of_partitioning(spark):
    tokenizer = TokenizerFile.read(queries.PACKING_TOKENIZER)
    texts = ["a " * size for size in range(40)] + ["a b", "a b", None]
    docs = documents(spark, texts, [*range(40), 40, 40, None])
    packed_df = pack_documents(
        docs, tokenizer, end_id=1, capacity=16, documents_per_shard=10
    )
    assert_contiguous(records(packed_df), 16)
    assert_same_rows(
        pack_documents(docs.repartition(3), tokenizer, 1, 16, 10), packed_df
    )
    tokens = np.frombuffer(
        b"".join(row["ids"] for row in records(assemble_sequences(packed_df))), "<u4"
    )
    expected = [
        token
        for ids in reference_token_ids(queries.PACKING_TOKENIZER, texts)
        for token in [*ids, 1]
    ]
    assert Counter(tokens) == Counter(expected)
    assert pack_documents(documents(spark, []), tokenizer, 1).count() == 0


def test_piece_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    sequences = OpenSequences(30)
    gaps = []

    def placement_cost(sequence_id, length):
        remaining_gaps = [
            gap - length * (i == sequence_id) for i, gap in enumerate(gaps)
        ]
        return (
            sum(count**2 for gap, count in Counter(remaining_gaps).items() if gap),
            gaps[sequence_id],
        )

    for length in (rng.choice([3, 4, 7, 11, 17, 19, 30]) for _ in range(300)):
        candidate_costs = [
            placement_cost(i, length) for i, gap in enumerate(gaps) if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        if candidate_costs:
            assert placement_cost(sequence_id, length) == min(candidate_costs)
        else:
            gaps.append(30)
        assert offset == 30 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_encoder_is_cached_per_worker(spark):
    load_encoder = TokenizerFile.read(queries.PACKING_TOKENIZER).share(spark)
    assert load_encoder() is load_encoder()


@pytest.mark.parametrize("end_id, width", [(65_535, 2), (65_536, 4)])
def test_ids_are_compacted_to_uint16_when_possible_and_output_as_uint32(
    spark, end_id, width
):
    tokenizer = TokenizerFile.read(queries.PACKING_TOKENIZER)
    texts = ["Some words.", None, "Été 語"]
    docs = documents(spark, texts)
    pieces = records(tokenize_into_pieces(docs, tokenizer, end_id, 64, compact=True))
    assert {len(piece["ids"]) / piece["length"] for piece in pieces} == {width}
    expected = [
        np.array([*ids, end_id], "<u4").tobytes()
        for ids in reference_token_ids(queries.PACKING_TOKENIZER, texts)
    ]
    assert collect_by_id(pack_documents(docs, tokenizer, end_id), "ids") == dict(
        enumerate(expected)
    )
