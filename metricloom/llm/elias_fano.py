"""Elias-Fano encoding of monotone integer sequences, with vectorised access and search.

Each value's low bits are bit-packed and its high bits are unary-coded, which takes about
``2 + log2(largest / count)`` bits per value (Elias 1974; Vigna 2013). Decoded values are never cached.
"""

from typing import NamedTuple

import numpy as np

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Lookup table: entry 8 * byte + n is the position of that byte's n-th set bit.
_SELECT_IN_BYTE = (
    np.argsort(~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable")
    .astype(np.uint8)
    .ravel()
)
# Low bits are read as one unaligned 64-bit word, of which up to seven bits are shifted out.
_MAX_LOW_BITS = 56
# Sized so that searching one batch fits in the CPU cache.
_TARGETS_PER_BATCH = 1 << 14
# One search costs about as much as reading this many values sequentially.
_VALUES_READ_PER_SEARCH = 4


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence. ``ones`` counts the set bits before each word of ``high``."""

    low_bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        low_bits = min(
            max((int(values[-1]) // len(values)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low = np.packbits(
            np.unpackbits(as_bytes, axis=1, count=low_bits, bitorder="little"),
            bitorder="little",
        )
        # A zero bit precedes each high-bits bucket's run of ones, and a final zero terminates the last run.
        positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        unary = np.zeros((positions[-1] + 1) // 64 * 64 + 64, bool)
        unary[positions] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))
        return cls(
            np.array([low_bits]),
            np.pad(low, (0, 8)),
            high,
            ones.astype(np.min_scalar_type(len(values))),
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``."""
        high = _select_bit(self.high, self.ones, indices, False) - indices - 1
        return high << self.low_bits[0] | self._low_at(indices)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the first index of each non-negative target, or -1 if it is not in the sequence.

        The unary part gives the range of values that share the target's high bits, and a binary search of their
        low bits finds its successor. A large set of targets would touch most of the values, so in that case the
        sequence is decoded in one sequential scan instead.
        """
        if _VALUES_READ_PER_SEARCH * len(targets) >= self.ones[-1]:
            values = self._all_values()
            successors = np.searchsorted(values, targets)
            return (successors + 1) * (
                values.take(successors, mode="clip") == targets
            ) - 1
        zeros = 64 * np.arange(len(self.ones)) - self.ones.astype(np.int64)
        indices = np.full(len(targets), -1)
        in_range = np.flatnonzero(targets >> self.low_bits[0] < zeros[-1] - 1)
        for batch in np.split(
            in_range, range(_TARGETS_PER_BATCH, len(in_range), _TARGETS_PER_BATCH)
        ):
            high, low = (
                targets[batch] >> self.low_bits[0],
                targets[batch] & (1 << self.low_bits[0]) - 1,
            )
            start, end = (
                _select_bit(self.high, zeros, high + side, True) - high - side
                for side in (0, 1)
            )
            successors = self._bisect(start, end, low)
            found = np.flatnonzero(
                (successors < end) & (self._low_at(successors) == low)
            )
            indices[batch[found]] = successors[found]
        return indices

    def _all_values(self) -> np.ndarray:
        positions = np.flatnonzero(
            np.unpackbits(self.high.view(np.uint8), bitorder="little").view(bool)
        )
        indices = np.arange(len(positions))
        return positions - indices - 1 << self.low_bits[0] | self._low_at(indices)

    def _bisect(
        self, start: np.ndarray, end: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each ``[start, end)`` whose low bits are at least ``low``, or ``end`` if none."""
        successors = start.copy()
        query_indices = np.arange(len(start))
        count = end - start
        while len(active := np.flatnonzero(count > 0)):
            query_indices = query_indices[active]
            start = start[active]
            count = count[active]
            half = count >> 1
            is_below = self._low_at(start + half) < low[query_indices]
            start = start + is_below * (half + 1)
            count = (count - is_below) >> 1
            successors[query_indices] = start
        return successors

    def _low_at(self, indices: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_offsets = indices * self.low_bits[0]
        return (
            words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.low_bits[0]) - 1
        )


def _select_bit(
    bits: np.ndarray, counts: np.ndarray, ranks: np.ndarray, inverted: bool
) -> np.ndarray:
    """Return the position of the set bit (or clear bit, if ``inverted``) at each zero-based rank in ``ranks``."""
    word_index = np.searchsorted(counts, ranks.astype(counts.dtype), "right") - 1
    word = ~bits[word_index] if inverted else bits[word_index]
    rank = (ranks - counts[word_index]).astype(np.uint64)
    # Each byte holds the cumulative popcount up to and including that byte of the word.
    prefix_counts = np.bitwise_count(word.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
    shift = 8 * np.bitwise_count(
        (rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_counts & _BYTE_MSB_MASK
    )
    rank -= prefix_counts << np.uint64(8) >> shift & np.uint64(0xFF)
    return (
        64 * word_index
        + shift
        + _SELECT_IN_BYTE[(word >> shift & np.uint64(0xFF)) * np.uint64(8) + rank]
    )
