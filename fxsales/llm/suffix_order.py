"""Sorting places of a text by what follows them, with hashes for comparisons."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


class HashedText:
    """Bytes with polynomial hashes of all prefixes, modulo 2^64."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.powers = _powers(BASE, len(data) + 1)
        self.prefixes = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.prefixes[1:])

    def window_hashes(self, length: int) -> np.ndarray:
        """A scrambled hash of the ``length`` bytes from each place on, the same in every text."""
        raw = self.prefixes[length:] - self.prefixes[:-length]
        raw *= _powers(INVERSE, len(raw))
        raw ^= raw >> np.uint64(32)
        raw *= np.uint64(0xD6E8FEB86659FD93)
        return raw ^ (raw >> np.uint64(32))

    def equal(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the strings of given lengths from places ``a`` and ``b`` have the same hash."""
        return ((self.prefixes[a + lengths] - self.prefixes[a]) * self.powers[b]
                == (self.prefixes[b + lengths] - self.prefixes[b]) * self.powers[a])

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How far the strings from ``a`` and ``b`` agree, up to ``most``, by binary search."""
        low, high = np.zeros_like(most), most.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a, b, middle)
            low = np.where(open_ & same, middle, low)
            high = np.where(open_ & ~same, middle - 1, high)
        return low


def suffix_order(text: HashedText, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The order of the strings of given ``lengths`` from ``starts``; equal ones keep their order.

    A mergesort that merges all pairs of runs of a width at once. Strings whose
    first eight bytes differ are told apart by these, others by the byte after
    their common start.
    """
    count = len(starts)
    heads = np.zeros(count, dtype=np.uint64)
    for i in range(8):
        heads = (heads << np.uint64(8)) | text.data[starts + i]

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        result = heads[a] < heads[b]
        ties = np.flatnonzero(heads[a] == heads[b])
        if len(ties):
            a, b = a[ties], b[ties]
            most = np.minimum(lengths[a], lengths[b])
            common = text.common(starts[a], starts[b], most)
            ends = common == most
            inside = np.where(ends, 0, common)
            result[ties] = np.where(ends, lengths[a] < lengths[b],
                                    text.data[starts[a] + inside] < text.data[starts[b] + inside])
        return result

    order, width, places = np.arange(count), 1, np.arange(count)
    while width < count:
        left = places[places // width % 2 == 0]
        middle = np.minimum(left // width * width + width, count)
        low, high = middle.copy(), np.minimum(middle + width, count)
        while len(active := np.flatnonzero(low < high)):
            at = (low[active] + high[active]) // 2
            smaller = before(order[at], order[left[active]])
            low[active] = np.where(smaller, at + 1, low[active])
            high[active] = np.where(smaller, high[active], at)
        merged = np.full(count, -1)
        merged[left + low - middle] = order[left]
        merged[merged < 0] = order[places // width % 2 == 1]
        order, width = merged, 2 * width
    return order
