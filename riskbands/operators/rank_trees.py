"""Percentiles of many growing or moving sets of numbers at once."""

from __future__ import annotations

import numpy as np


class RankTrees:
    """One Fenwick tree per row of ``values``, holding any of the row's numbers.

    Numbers are added and removed by their column, for all rows together, and
    the k-th smallest of those held is found without sorting: each step takes
    as many array operations as the logarithm of the row length.
    """

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, order, axis=1)
        self.place = np.argsort(order, axis=1) + 1  # of each number in its row's order, from 1
        self.top = 1 << max(values.shape[1], 1).bit_length() - 1
        self.counts = np.zeros((len(values), 2 * self.top), dtype=np.int32)
        self.rows = np.arange(len(values))

    def change(self, column: int, by: int, rows: np.ndarray | slice = slice(None)) -> None:
        """Add (``by`` 1) or remove (-1) the numbers in ``column``, in ``rows`` only if given."""
        rows, at = self.rows[rows], self.place[rows, column]
        while len(at):
            self.counts[rows, at] += by
            at = at + (at & -at)
            inside = at < self.counts.shape[1]
            rows, at = rows[inside], at[inside]

    def smallest(self, k: int) -> np.ndarray:
        """Per row, the k-th smallest number held (from 0); rows hold more than ``k``."""
        at, left, step = np.zeros(len(self.rows), dtype=np.int64), np.full(len(self.rows), k + 1), self.top
        while step:
            count = self.counts[self.rows, at + step]
            right = count < left
            at, left, step = at + step * right, left - count * right, step >> 1
        return self.sorted[self.rows, np.minimum(at, self.sorted.shape[1] - 1)]

    def percentile(self, level: float, held: int) -> np.ndarray:
        """Per row, the percentile of the ``held`` numbers in it, interpolated, to six places."""
        position = level * (held - 1)
        low = self.smallest(int(position))
        high = self.smallest(min(int(position) + 1, held - 1))
        return np.round(low + (position - int(position)) * (high - low), 6)
