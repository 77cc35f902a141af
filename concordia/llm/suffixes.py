"""Sort suffixes of a text by hash comparison.

Prefix hashes of the text give the hash of any stretch in one step, so a
binary search finds how far two suffixes agree, and one more byte tells which
is smaller: a comparison takes a number of steps that grows with the logarithm
of its depth.  A merge sort over these comparisons runs on whole arrays: all
elements look for their place in the neighbouring run at the same time.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers; the longest list asked for is kept."""
    if len(_POWERS.get(int(base), ())) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        _POWERS[int(base)] = np.multiply.accumulate(out)
    return _POWERS[int(base)][:n]


class Text:
    """Bytes with their prefix hashes; suffixes are compared over ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self.data, self.depth = data, depth
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(INVERSE, len(data) + 1)

    def hashes(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes share, up to the depth."""
        same = np.zeros(len(a), np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        while step:
            longer = same + step
            fits = longer <= self.depth
            longer = np.where(fits, longer, 0)
            same = np.where(fits & (self.hashes(a, longer) == self.hashes(b, longer)), longer, same)
            step >>= 1
        return same

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix a is smaller than, equal to or larger than b."""
        same = self.common(a, b)
        at = np.minimum(same, self.depth - 1)
        x, y = self.data[a + at].astype(np.int64), self.data[b + at].astype(np.int64)
        return np.where(same == self.depth, 0, np.sign(x - y))

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes are equal, byte by byte where their hashes are."""
        found = self.hashes(a, self.depth) == self.hashes(b, self.depth)
        reach = np.arange(self.depth)
        pairs = np.flatnonzero(found)
        for i in range(0, len(pairs), 20_000):
            some = pairs[i : i + 20_000]
            found[some] = (self.data[a[some, None] + reach] == self.data[b[some, None] + reach]).all(1)
        return found


def sort_suffixes(text: Text, starts: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Stable order of suffixes inside each part; ``part`` is sorted already."""
    order = np.arange(len(starts))
    first = np.searchsorted(part, part)
    last = np.searchsorted(part, part, side="right")
    width = 1
    while width < (last - first).max(initial=0):
        place = np.arange(len(order)) - first
        run = place // width
        other = first + (run ^ 1) * width  # the run to merge with
        low, high = np.minimum(other, last), np.minimum(other + width, last)
        moving = np.flatnonzero(low < high)
        own, begin = starts[order[moving]], low[moving]
        low, high, left = low[moving], high[moving], run[moving] % 2 == 0
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high) // 2, begin)
            sign = text.before(starts[order[middle]], own)
            smaller = (sign < 0) | (sign == 0) & ~left  # equal suffixes keep their order
            low = np.where(open_ & smaller, middle + 1, low)
            high = np.where(open_ & ~smaller, middle, high)
        target = np.arange(len(order))
        pair = first[moving] + run[moving] // 2 * 2 * width
        target[moving] = pair + place[moving] % width + low - begin
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, 2 * width
    return order


def repeated(text: Text, starts: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Which suffixes also start at an earlier place of their part."""
    order = sort_suffixes(text, starts, part)
    same = np.zeros(len(starts), bool)
    if len(starts) > 1:
        near = (part[1:] == part[:-1]) & text.equal(starts[order[1:]], starts[order[:-1]])
        same[order[1:]] = near
    return same
