"""Helpers for jobs over columns of vectors: which rows count, batches as matrices, and shortlists of the best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWEST = np.finfo(np.float64).min


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector isn't NULL or empty and holds no NULL or non-finite entry."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return rows.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))


def usual_length(rows: DataFrame, column: str) -> tuple[int, int]:
    """The length that most vectors have (the greatest, if several are as common), and how many rows have it."""
    most = (rows.groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.desc("length")).first())
    return (most["length"], most["rows"]) if most else (0, 0)


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def held_then_streamed(batches: Iterator[pa.RecordBatch], flag: str) -> tuple[pa.Table | None, Iterator[pa.RecordBatch]]:
    """Split a task's rows, sorted by the boolean ``flag``: the false ones as one table, the true ones still to come."""
    held, first = [], None
    for batch in batches:
        false = batch.num_rows - batch[flag].true_count
        if false:
            held.append(batch.slice(0, false))
        if false < batch.num_rows:
            first = batch.slice(false)
            break

    def rest():
        if first is not None:
            yield first
            yield from batches
    return (pa.Table.from_batches(held).combine_chunks() if held else None), rest()


def contenders(scores: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``scores`` that reach their row's ``floor`` and can be among the best ``k`` of the row, ties included."""
    within = scores >= floor[:, None]
    crowded = np.flatnonzero(within.sum(axis=1) > k)
    if len(crowded):
        cut = np.partition(scores[crowded], -k, axis=1)[:, -k]
        within[crowded] &= scores[crowded] >= cut[:, None]
    return np.nonzero(within)


class Shortlists:
    """The best ``k`` entries of each of many lists: highest score first, ties by smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k = k
        self.floor = floor.copy()  # a list's lowest score that may enter
        self._parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, floor.dtype))]
        self._waiting = 0

    def offer(self, owner: np.ndarray, ident: np.ndarray, score: np.ndarray) -> None:
        self._parts.append((owner, ident, score))
        self._waiting += len(owner)
        if self._waiting > 2 * self.k * len(self.floor) + 10_000:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Drop what isn't among the best; returns owners, ids and scores in order."""
        owner, ident, score = (np.concatenate(c) for c in zip(*self._parts))
        order = np.lexsort((ident, -score, owner))
        owner, ident, score = owner[order], ident[order], score[order]
        starts = np.searchsorted(owner, owner)
        place = np.arange(len(owner)) - starts
        full = place == self.k - 1
        self.floor[owner[full]] = np.maximum(self.floor[owner[full]], score[full])
        best = place < self.k
        self._parts, self._waiting = [(owner[best], ident[best], score[best])], 0
        return self._parts[0]
