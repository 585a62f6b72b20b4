"""Encode batches of texts using a public tokenizer file."""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from barforge.llm.texts import strings_from_buffers, slice_by_bytes, get_utf8_buffers

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 128
# Common words appear early, so capping the cache at this size causes few extra misses.
_WORD_CACHE_SIZE = 1_000_000
# Rare in real text. Its token id marks word boundaries when multiple words are encoded in one call.
_WORD_SEPARATOR = " ~"
# Covers every combination of whitespace, letters and punctuation at which texts are split into words.
_PROBE_TEXT = " It's  a test,e.g. of 3.14, (x)...\n\nÉté. \n\tcafé,\r\nn'est\u00a0 ça \u0301a 'll 語 ΟΔΟΣ. end!\n  "
# Accented and unaccented Latin letters. No Unicode normalization form composes two of them.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.read_bytes(), path.suffix == ".model")

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file contents and the library version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + self.content
        ).hexdigest()

    def share(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the file and return a function that tasks call to get the encoder.

        A Python worker retains a broadcast while its tasks use it, so they share one encoder and its word cache.
        """
        broadcast_file = spark.sparkContext.broadcast(replace(self))
        return lambda: broadcast_file.value._encoder

    @cached_property
    def _encoder(self) -> "Encoder":
        return Encoder(self)


class Encoder:
    """Encodes texts to the same token ids as the library, without added special tokens, truncation or padding.

    Most tokenizers never merge across word boundaries. For those, token ids are cached per word and concatenated,
    which is several times faster than encoding whole texts.
    """

    def __init__(self, file: TokenizerFile) -> None:
        self._pieces = (
            sentencepiece.SentencePieceProcessor(model_proto=file.content)
            if file.is_sentencepiece
            else None
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.encodes_by_word = False
        if not file.is_sentencepiece:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._divider = self._ids(_WORD_SEPARATOR)
            self.encodes_by_word = len(self._divider) == 1 and self._keeps_words_apart()
        if self.encodes_by_word:
            self._spellings = self._latin_spellings()
            self._model_alone = tokenizers.Tokenizer(self._tokenizer.model)
            self._model_alone.pre_tokenizer = (
                tokenizers.pre_tokenizers.WhitespaceSplit()
            )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in consecutive slices of the batch. Nulls are treated as empty."""
        if not self.encodes_by_word:
            yield from map(self._encode_each, slice_by_bytes(texts))
            return
        words, offsets_per_slice = zip(*map(_cut_words, slice_by_bytes(texts)))
        # Append an empty word so that the dictionary is never empty.
        dict_encoded = pa.chunked_array([*words, pa.array([""])]).dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.chunks[-1].dictionary)
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks]
        )
        for word_offsets in offsets_per_slice:
            ids = ids_by_word.take(word_indices[: word_offsets[-1]].combine_chunks())
            word_indices = word_indices[word_offsets[-1] :]
            yield pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _ids(self, text: str) -> list[int]:
        if self._pieces:
            return self._pieces.encode(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching those that start with whitespace since they cannot merge with a preceding separator."""
        letters = "".join(map(chr, self._spellings)).strip()
        encoders_by_pattern = {
            f"^ [{letters}]+$": self._latin_ids,
            f"^[ \n][^{_WORD_SEPARATOR[-1]}]*$": self._ids,
        }
        parts = []
        positions = []
        pending = np.arange(len(words))
        for pattern, encode in encoders_by_pattern.items():
            is_match = pc.match_substring_regex(words, pattern).to_numpy(
                zero_copy_only=False
            )
            matched_words = words.filter(is_match)
            starts = range(0, len(matched_words), _WORDS_PER_CALL)
            parts += [
                self._encode_together(
                    matched_words[start : start + _WORDS_PER_CALL], encode
                )
                for start in starts
            ]
            positions.append(pending[is_match])
            words = words.filter(~is_match)
            pending = pending[~is_match]
        ids = pa.concat_arrays([*parts, self._encode_each(words)])
        return ids.take(np.argsort(np.concatenate([*positions, pending])))

    def _latin_ids(self, text: str) -> list[int]:
        """Encode Latin-letter words, normalizing them with a lookup table to skip half of the library's work."""
        return self._model_alone.encode_batch_fast(
            [text.translate(self._spellings)], add_special_tokens=False
        )[0].ids

    def _encode_together(
        self, words: pa.Array, encode: Callable[[str], list[int]]
    ) -> pa.ListArray:
        ids = np.array(
            encode(_WORD_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])),
            np.int32,
        )
        is_separator = ids == self._divider[0]
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))).astype(np.int32),
            ids[~is_separator],
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), _TOKEN_IDS_TYPE)

    def _units(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the strings passed to the tokenizer's model."""
        normalized = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]

    def _keeps_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or token.content.isalpha() or set(token.content) & set(" \n.,")
            for token in added_tokens
        ):
            return False
        if not self._tokenizer.pre_tokenizer or len(self._units(" word")) != 1:
            return False
        words, _ = _cut_words(pa.array([_PROBE_TEXT]))
        return self._units(_PROBE_TEXT) == [
            pre_token for word in words.to_pylist() for pre_token in self._units(word)
        ]

    def _latin_spellings(self) -> dict[int, str]:
        """Map the leading space, and each Latin letter that does not split a word, to its pre-tokenized form."""
        word_prefix = self._units(" x")[0].removesuffix("x")
        translation_table = {ord(" "): f" {word_prefix}"}
        for letter in _LATIN_LETTERS:
            pre_token, *rest = self._units(f" x{letter}x")
            if not rest:
                translation_table[ord(letter)] = pre_token[len(word_prefix) + 1 : -1]
        return translation_table


def _cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where whitespace starts or a period or comma follows a letter. Return the words and per-text word offsets."""
    data, offsets = get_utf8_buffers(texts)
    candidates = np.flatnonzero(data <= ord("."))
    current = data[candidates]
    previous = data.take(candidates - 1, mode="clip")
    follows_word = previous > ord(" ")
    after_multibyte = np.flatnonzero(previous >= 0x80)
    follows_word[after_multibyte] = ~np.isin(
        data.take(candidates[after_multibyte] - 2, mode="clip"), _MULTIBYTE_SPACE_BYTES
    )
    follows_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary[candidates] = is_space & follows_word | is_punctuation & follows_letter
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
