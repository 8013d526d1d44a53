"""Rising sequences of integers in few bits, searched without unpacking them.

Elias-Fano coding keeps the low bits of each number as they are and the high
bits as steps in a bit vector: about two bits and the logarithm of the mean gap
for each number.  All methods take and return whole arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Position of the n-th set bit of each byte.
_BIT_PLACES = np.array([[*[i for i in range(8) if b >> i & 1], *[8] * 8][:8] for b in range(256)], dtype=np.uint8)

#: Numbers whose bits are laid out at once.
_PACKED = 1 << 16


def _select(octets: np.ndarray, before: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Where the nth (from 0) set bit lies, given the number of set bits before each byte."""
    at = np.searchsorted(before, nth, side="right") - 1
    return at * 8 + _BIT_PLACES[octets[at], nth - before[at]]


@dataclass(frozen=True)
class EliasFano:
    """A coded sequence; its arrays may be memory-mapped."""

    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def code(cls, values: np.ndarray) -> EliasFano:
        """Code integers from 0 in rising order; repeats may occur."""
        values = np.asarray(values, dtype=np.int64)
        size = max(1, len(values))
        low_bits = max(0, int(np.log2(max(1, int(values[-1]) // size if len(values) else 1))))
        # A multiple of eight numbers fills whole bytes.
        parts = (values[at : at + _PACKED, None] >> np.arange(low_bits) & 1 for at in range(0, size, _PACKED))
        low = np.concatenate([np.packbits(bits.astype(np.uint8).ravel(), bitorder="little") for bits in parts])
        steps = np.zeros((int(values[-1]) >> low_bits if len(values) else 0) + len(values) + 2, dtype=np.uint8)
        steps[(values >> low_bits) + np.arange(len(values))] = 1
        high = np.packbits(steps, bitorder="little")
        ones = np.bitwise_count(high).astype(np.int64)
        before = np.cumsum(ones) - ones
        return cls(
            low_bits, np.append(low, np.zeros(4, np.uint8)), high, before.astype(np.int32),
            (np.arange(len(high)) * 8 - before).astype(np.int32),
        )

    def _low(self, at: np.ndarray) -> np.ndarray:
        byte, shift = np.divmod(at * self.low_bits, 8)
        found = sum(self.low[byte + i].astype(np.int64) << 8 * i for i in range(4))
        return (found >> shift) & ((1 << self.low_bits) - 1)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        return (_select(self.high, self.ones, at) - at << self.low_bits) + self._low(at)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that is not below each value, and whether it is equal.

        Values must not exceed the largest number.
        """
        step = values >> self.low_bits
        inverse = ~self.high
        at = np.where(step > 0, _select(inverse, self.zeros, np.maximum(step - 1, 0)) + 1 - step, 0)
        stop = _select(inverse, self.zeros, step) - step
        want = values & ((1 << self.low_bits) - 1)
        # Numbers with the same high bits rise by their low bits, so halving finds the place.
        end = stop.copy()
        left = np.flatnonzero(at < end)
        while len(left):
            middle = (at[left] + end[left]) // 2
            below = self._low(middle) < want[left]
            at[left[below]] = middle[below] + 1
            end[left[~below]] = middle[~below]
            left = left[at[left] < end[left]]
        equal = at < stop
        equal[equal] = self._low(at[equal]) == want[equal]
        return at, equal
