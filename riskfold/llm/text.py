"""Words and word hashes of many texts at once, as flat arrays for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on this much text at a time, which bounds their memory.
SLICE_BYTES = 1 << 20

# For each byte, whether it belongs to a word. Letters include everything outside ASCII.
NON_WHITESPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_SPACE = pa.scalar(b" ", pa.large_binary())
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())


def to_utf8_bytes(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text; none for null."""
    return texts.cast(pa.large_binary()).fill_null(_EMPTY_BYTES)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large binary array end to end, and the bounds of its values among them."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive bounds, without a copy."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts, each of at most ``size`` bytes besides its last text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of things with the given sizes, each of at most ``limit`` besides its last thing."""
    firsts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (slice(*ends) for ends in pairwise([0, *firsts.tolist(), len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive numbers from each ``starts[i]``, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def group_into_lists(
    values: pa.Array | np.ndarray, owners: np.ndarray, count: int
) -> pa.Array:
    """One list of values for each of ``count`` owners; ``owners`` must be ascending."""
    bounds = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of equal length as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers, ascending. Sorting finds them faster than ``np.unique`` does."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def group_into_sets(owners: np.ndarray, members: np.ndarray, count: int) -> pa.Array:
    """The distinct members, which are below 2**31, of each of ``count`` owners."""
    pairs = distinct(owners.astype(np.int64) << 32 | members)
    return group_into_lists(pairs.astype(np.int32), pairs >> 32, count)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(length):
        combined *= _GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def window_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """For every ``length`` consecutive hashes, the place of the first with the least top half."""
    least = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & 0xFFFFFFFF).astype(np.int64)


class TokenizedTexts:
    """The words of several texts, numbered consecutively across the texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``bounds[t]`` up to
    ``bounds[t + 1]``, which are ``counts[t]`` many. ``lower`` folds A-Z and nothing else.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NON_WHITESPACE_TABLE,
        lower: bool = False,
    ):
        ended = pc.binary_join_element_wise(to_utf8_bytes(texts), _EMPTY_BYTES, _SPACE)
        data, self._text_starts = flatten_binary_array(ended)
        # The padding lets hashes() load eight bytes at any word.
        content = data.tobytes() + b" " * 8
        self.data = np.frombuffer(content.lower() if lower else content, np.uint8)
        inside = np.frombuffer(b"\0" + content.translate(word_bytes), np.bool_)
        self._edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text of each of some words."""
        return np.searchsorted(self.bounds, words, "right") - 1

    def values(self) -> pa.Array:
        """The bytes of each word."""
        words_and_gaps = build_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def window_starts(self, length: int) -> np.ndarray:
        """The first word of every ``length`` consecutive words that lie in one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its ``first_bytes``."""
        sizes = self.ends - self.starts
        if first_bytes:
            sizes = np.minimum(sizes, first_bytes)
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        seeds = sizes.astype(np.uint64) * _GOLDEN_GAMMA
        hashes = mix64(
            seeds + (octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        longer = np.flatnonzero(sizes > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = sizes[longer] - done
            octet = (
                octets[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] + octet)
            longer = longer[left > 8]
        for word, start in zip(longer, self.starts[longer]):
            hashes[word] = xxhash.xxh64_intdigest(
                self.data[start : start + sizes[word]]
            )
        return hashes

    def character_spans(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the words from ``first`` up to ``end`` lie in their text, in characters from 0."""
        trailing = np.flatnonzero(self.data & 0xC0 == 0x80)

        def characters_before(byte: np.ndarray) -> np.ndarray:
            return byte - np.searchsorted(trailing, byte)

        origin = characters_before(self._text_starts[self.text_of(first)])
        return (
            characters_before(self.starts[first]) - origin,
            characters_before(self.ends[end - 1]) - origin,
        )
