"""Vectorized helpers for the texts in an Arrow batch, so that tasks avoid per-word Python loops."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
# Fixed per-row overhead, so that slices of empty texts are also bounded in size.
_ROW_BYTES = 256
_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split the array into consecutive slices of whole texts, about ``target_bytes`` each. Nulls become empty strings."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    boundaries = [0, *(np.flatnonzero(np.diff(ends // target_bytes)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32
    )
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` delimited by ``offsets``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


class Words:
    """The lowercased words in a batch of texts, where a word is a run of accepted characters and combining marks.

    The texts are concatenated into one string, with all non-word characters replaced by spaces. Word ``i`` belongs to
    text ``rows[i]`` and spans ``starts[i]`` to ``ends[i]`` in that string. Any substring can be hashed in constant time.
    """

    def __init__(self, texts: pa.Array, accepts: Callable[[str], bool]) -> None:
        code_points = np.frombuffer(
            " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        char_counts = np.bincount(code_points)
        translation_table = np.full(len(char_counts), _SPACE, np.uint64)
        for character in map(chr, np.flatnonzero(char_counts)):
            if accepts(character) or unicodedata.category(character).startswith("M"):
                translation_table[ord(character)] = ord(character.lower()[0])
        normalized = translation_table[code_points]

        boundaries = np.flatnonzero(np.diff(normalized != _SPACE)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.per_text = np.diff(
            np.searchsorted(
                self.starts, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
            )
        )
        self.rows = np.repeat(np.arange(len(texts)), self.per_text)

        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            normalized * np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._rewind = np.cumprod(
            np.full(len(code_points), _HASH_BASE_INVERSE, np.uint64)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each substring."""
        return ((self._sums[ends] - self._sums[starts]) * self._rewind[starts]).view(
            np.int64
        )
