"""Vectors as short codes: one byte for each part of a vector, naming the nearest entry of a codebook.

Components are taken as whole 256ths, and all sums and distances are whole numbers, so codes
and codebooks are the same for any partitioning.

The nearest entry is found by a search over sorted neighbour lists: from a first guess, its
neighbours are tried from the closest outwards. A closer one takes the guess's place, and its
list is gone through instead, without the entries already tried. The search ends at a neighbour
more than twice as far from the guess as the guess is from the vector: by the triangle
inequality, neither it nor any later one can be closer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import with_kept

SCALE = 256
_ROWS = 4096
# Squared distances of larger components could exceed 64 bits.
_LARGEST = 1 << 26


class Codebooks(NamedTuple):
    """``entries[part, entry, position]``, whole 256ths of a component."""

    entries: np.ndarray

    @property
    def size(self) -> int:
        """Components of the vectors that these codebooks are for."""
        return self.entries.shape[0] * self.entries.shape[2]


class Search:
    """Exact nearest entries of many parts of vectors at once. Of equally near entries the first counts."""

    def __init__(self, books: Codebooks):
        self.entries = books.entries
        apart = self.entries[:, :, None] - self.entries[:, None]
        self.between = np.einsum("pabi,pabi->pab", apart, apart)
        self.near = np.argsort(self.between, axis=2, kind="stable")

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entries and their squared distances, ``[row, part]`` each."""
        parts, entries, width = self.entries.shape
        points = vectors.reshape(-1, width)
        part = np.tile(np.arange(parts), len(vectors))
        best = np.zeros(len(points), np.int64)
        away = self._distance(points, part, best)
        tried = np.zeros((len(points), entries), bool)
        tried[:, 0] = True
        rows, step = np.arange(len(points)), np.zeros(len(points), np.int64)
        while len(rows):
            other = self.near[part[rows], best[rows], step]
            going = self.between[part[rows], best[rows], other] <= 4 * away[rows]
            rows, other, step = rows[going], other[going], step[going] + 1
            new = np.flatnonzero(~tried[rows, other])
            at, entry = rows[new], other[new]
            tried[at, entry] = True
            distance = self._distance(points[at], part[at], entry)
            closer = (distance < away[at]) | ((distance == away[at]) & (entry < best[at]))
            best[at[closer]], away[at[closer]] = entry[closer], distance[closer]
            step[new[closer]] = 0
            rows, step = rows[step < entries], step[step < entries]
        return best.reshape(-1, parts), away.reshape(-1, parts)

    def _distance(self, points: np.ndarray, part: np.ndarray, entry: np.ndarray) -> np.ndarray:
        apart = points - self.entries[part, entry]
        return np.einsum("ni,ni->n", apart, apart)


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _whole(column: pa.Array, size: int) -> np.ndarray:
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if values.size and np.abs(values).max() > _LARGEST:
        raise ValueError(f"components beyond {_LARGEST // SCALE} cannot be coded exactly")
    return values.astype(np.int64).reshape(-1, size)


def train(rows: DataFrame, ident: str, vector: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks for ``parts`` equal parts of the vectors, from the vectors with the smallest ``ident``.

    In each round all vectors are assigned, and each entry becomes the mean of its parts, rounded down; unused entries
    stay. Only vectors that ``usable`` accepts and that are as long as the first one count; without any, the
    codebooks are empty. ``parts`` must divide their length.
    """
    good = rows.where(usable(vector)).select(F.col(ident).alias("id"), F.col(vector).alias("vector"))
    first = [r["vector"] for r in good.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    whole = _whole(pa.array([v for v in first if len(v) == size], pa.list_(pa.float64())), size)
    books = Codebooks(np.ascontiguousarray(whole.reshape(len(whole), parts, -1).swapaxes(0, 1)))
    good = good.where(F.size("vector") == size).select("vector")
    for _ in range(rounds):
        sums = good.mapInArrow(_summing(books), "place int, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
        place, total, n = np.array(sums.collect(), np.int64).reshape(-1, 3).T
        new = books.entries.copy()
        new.reshape(-1)[place] = total // n
        books = Codebooks(new)
    return books


def _summing(books: Codebooks):
    """The Arrow step that assigns vectors; it returns the sums and numbers of each component of each entry."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(books)
        totals, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                vectors = _whole(batch.column(0)[at : at + _ROWS], books.size)
                slot = (search(vectors)[0] + np.arange(parts) * entries).ravel()
                np.add.at(totals, slot, vectors.reshape(-1, width))
                counts += np.bincount(slot, minlength=len(counts))
        used = np.flatnonzero(np.repeat(counts, width))
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(totals.ravel()[used]), pa.array(np.repeat(counts, width)[used])],
                              names=["place", "total", "n"])

    return run


def encode(rows: DataFrame, vector: str, books: Codebooks, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, ``code`` (one byte for each part) and ``error`` (squared distance to what the code stands for, in whole 256ths).

    Rows whose vector is not ``usable``, or not as long as those of the codebooks, have no code and are left out.
    """
    keep, schema = with_kept(rows, keep, "code binary, error long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(books)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                best, away = search(_whole(batch.columns[-1], books.size))
                codes = [c.tobytes() for c in best.astype(np.uint8)]
                yield pa.record_batch([*batch.columns[:-1], pa.array(codes, pa.binary()), pa.array(away.sum(axis=1))],
                                      names=schema.fieldNames())

    good = rows.where(usable(vector) & (F.size(vector) == books.size))
    return good.select(*keep, F.col(vector)).mapInArrow(run, schema)


def decode(rows: DataFrame, books: Codebooks, keep: tuple[str, ...] = (), code: str = "code") -> DataFrame:
    """``keep`` and ``vector``, what each code stands for; null for null codes."""
    keep, schema = with_kept(rows, keep, "vector array<float>")
    parts = np.arange(books.entries.shape[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if c is None else (books.entries[parts, np.frombuffer(c, np.uint8)].ravel() / SCALE).astype(np.float32)
                     for c in batch.columns[-1].to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.list_(pa.float32()))], names=schema.fieldNames())

    return rows.select(*keep, F.col(code)).mapInArrow(run, schema)
