"""Rolling statistics over whole groups of sorted rows, a column at a time.

A statistic over ``n`` rows adds the ``n`` shifted copies of a column, oldest first, so it takes ``n`` cheap steps over
many rows at once and rounds like adding the values of each frame one after another.  Like the rolling columns of
this package it is NULL unless all ``n`` values are present.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows taken at a time (more where one group has more), few enough to stay in the processor's cache.
ROWS = 1 << 15


class Series:
    """Values in order, with which of them are present and each one's place in its group."""

    def __init__(self, values: np.ndarray, present: np.ndarray, place: np.ndarray) -> None:
        self.values, self.present, self.place = values, present, place

    @classmethod
    def of(cls, column: pa.ChunkedArray, place: np.ndarray) -> Series:
        return cls(column.to_numpy().astype(float), column.is_valid().to_numpy(), place)

    def where(self, chosen: np.ndarray, place: np.ndarray) -> Series:
        return Series(self.values[chosen], self.present[chosen], place)

    def full(self, n: int) -> np.ndarray:
        """Rows whose last ``n`` values are all present."""
        seen = np.concatenate([np.zeros(n, np.int64), np.cumsum(self.present)])
        return (self.place >= n - 1) & (seen[n:] - seen[:-n] == n)

    def _shifts(self, n: int) -> Iterator[np.ndarray]:
        before = np.concatenate([np.zeros(n - 1), self.values])
        return (before[i : i + len(self.values)] for i in range(n))

    def total(self, n: int) -> Series:
        out = np.zeros(len(self.values))
        for shifted in self._shifts(n):
            out += shifted
        return Series(out, self.full(n), self.place)

    def mean(self, n: int) -> Series:
        out = self.total(n)
        out.values /= n
        return out

    def deviation(self, n: int) -> Series:
        """Sample standard deviation, by running means."""
        mean, squares = np.zeros(len(self.values)), np.zeros(len(self.values))
        for seen, shifted in enumerate(self._shifts(n), 1):
            apart = shifted - mean
            step = apart / seen
            mean += step
            squares += apart * (apart - step)
        return Series(np.sqrt(squares / (n - 1)), self.full(n), self.place)

    def before(self, n: int) -> Series:
        """The values ``n`` rows earlier."""
        at = np.maximum(np.arange(len(self.values)) - n, 0)
        return Series(self.values[at], self.present[at] & (self.place >= n), self.place)

    def peak(self, n: int) -> tuple[Series, np.ndarray]:
        """The greatest value present in the last ``n`` rows, or in as many as there are, and how many rows ago it first stood."""
        rows = np.arange(len(self.values))
        best, width = np.where(self.present, rows, -1), 1
        values = np.append(self.values, -np.inf)  # at -1: none present
        while width < n:
            step = min(width, n - width)
            older = np.where(self.place >= step, best[np.maximum(rows - step, 0)], -1)
            wins = (older >= 0) & ((best < 0) | (values[older] >= values[best]) | np.isnan(values[older]))
            best, width = np.where(wins, older, best), width + step
        return Series(values[best], best >= 0, self.place), rows - best

    def least(self, n: int) -> Series:
        out, width = self.values, 1
        while width < n:
            step = min(width, n - width)
            out, width = np.fmin(out, out[np.maximum(np.arange(len(out)) - step, 0)]), width + step
        return Series(out, self.full(n), self.place)

    def arrow(self, kind: pa.DataType | None = None) -> pa.Array:
        return pa.array(self.values, kind or pa.float64(), mask=~self.present)


def places(starts: np.ndarray) -> np.ndarray:
    """Each row's place in its group, from which rows start one."""
    rows = np.arange(len(starts))
    return rows - np.maximum.accumulate(np.where(starts, rows, 0))


def _starts(key: pa.ChunkedArray) -> np.ndarray:
    changed = pc.not_equal(key[1:], key[:-1]).to_numpy()
    return np.concatenate([np.ones(min(len(key), 1), bool), changed.astype(bool)])


def add_by_group(rows: DataFrame, key: str, order: str, added: T.StructType, compute: Callable[[pa.Table, np.ndarray], list[pa.Array]]) -> DataFrame:
    """``rows`` with the columns ``added`` that ``compute`` gives for whole groups of ``key`` in ``order``.

    ``compute`` gets the rows of some groups and marks where each group starts.  ``rows`` must be partitioned by ``key``, which is never NULL.
    """

    def extended(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            new = compute(table, starts)
        for field, column in zip(added, new, strict=True):
            table = table.append_column(field.name, column)
        return table.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows
            if held < ROWS:
                continue
            table = pa.Table.from_batches(waiting)
            starts = _starts(table[key])
            last = int(np.flatnonzero(starts)[-1])
            if last:
                yield from extended(table.slice(0, last), starts[:last])
            waiting = table.slice(last).to_batches()
            held = 0 if last else held // 2  # a long group waits for as many rows again
        if waiting:
            table = pa.Table.from_batches(waiting)
            if table.num_rows:
                yield from extended(table, _starts(table[key]))

    return rows.sortWithinPartitions(key, order).mapInArrow(run, T.StructType([*rows.schema.fields, *added.fields]))
