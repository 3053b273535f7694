"""An FM-index over an integer sequence, with vectorized search for batches of phrases."""

from __future__ import annotations

import numpy as np


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, from the least to the most significant symbol bit.

    This leaves the symbols sorted at the last level. Descending from a position therefore gives
    the symbol's rank at that position plus the number of smaller symbols, which is the LF mapping
    of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping for ``symbols``, defaulting to the symbols at ``positions``."""
        for bit, level in enumerate(self._levels):
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive integers, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_every == 0
        self._rows = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching index row and the match count of each phrase in ``symbols``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._rows)
        active = np.arange(len(starts))
        for suffix_length in range(1, lengths.max(initial=0) + 1):
            symbol = symbols[starts[active] + lengths[active] - suffix_length]
            low[active] = self._transform.descend(low[active], symbol)
            high[active] = self._transform.descend(high[active], symbol)
            active = active[
                (low[active] < high[active]) & (lengths[active] > suffix_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start of each row's suffix by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = rows = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows] = tied
        ranks[tied] = np.maximum.accumulate(rows * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied, rows = tied[still_tied], rows[still_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffix_array
