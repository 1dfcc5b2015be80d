"""Approximate nearest neighbours through learned partitions.

From a sample, a neighbour graph is built and cut into balanced parts with few edges between
them. A small classifier learns which part a vector belongs to; it places every row, and it
routes a query to its most probable parts, whose rows are ranked exactly. The number of parts
to search is the smallest that finds enough true neighbours of held-out sample rows; a query
whose parts hold too few rows searches further ones until there are enough.

The number of parts grows with the square root of the table, as far as the sample can tell
them apart, so a query looks at a falling share of the rows where the vectors have structure.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.lattice_dedup import unit_vectors, usable
from tickerlake.llm.linking import map_groups

_ROWS = 4096  # candidates of a block
_QUERIES = 1024  # queries of a block
_PARTS = 16  # the least number of parts
_ROWS_ROOT = 14  # beyond that, one part for so many units of the root of the number of rows


class Router(NamedTuple):
    weights: np.ndarray  # dimensions + 1 x parts
    probes: int

    def ranked_parts(self, x: np.ndarray) -> np.ndarray:
        """All parts for every vector, the most probable first."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def balanced_parts(neighbours: np.ndarray, parts: int, seed: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size, keeping neighbours together.

    Starts from ``seed`` (an affinity of every node to every part). In every round nodes move
    to the part where most of their neighbours are, the surest first, while it has room.
    """
    count = len(neighbours)
    room = int(np.ceil(count / parts * 1.05))
    gain, label = seed, np.full(count, -1)
    for _ in range(rounds):
        label = np.full(count, -1)
        free = np.full(parts, room)
        best = np.sort(gain, axis=1)
        for node in np.argsort(best[:, -2] - best[:, -1], kind="stable"):
            for part in np.argsort(-gain[node], kind="stable"):
                if free[part]:
                    label[node] = part
                    free[part] -= 1
                    break
        votes = np.zeros((count, parts))
        near = neighbours.ravel()
        own = np.repeat(np.arange(count), neighbours.shape[1])
        np.add.at(votes, (own, label[near]), 1)
        np.add.at(votes, (near, label[own]), 1)  # links count both ways
        gain = votes + 0.01 * seed
    return label


def learn_router(x: np.ndarray, parts: int = _PARTS, nearest: int = 10, recall: float = 0.97) -> Router:
    """Fit on unit vectors ``x``; a fifth of them is held out to choose the number of probes."""
    parts = max(1, min(parts, len(x) // 20))
    rng = np.random.default_rng(len(x))
    tested, fitted = np.split(rng.permutation(len(x)), [len(x) // 5])
    y = x[fitted]
    if parts == 1:
        return Router(np.zeros((x.shape[1] + 1, 1)), 1)
    near = y @ y.T
    np.fill_diagonal(near, -2)
    graph = np.argpartition(-near, min(nearest, len(y) - 1), axis=1)[:, :nearest]
    label = balanced_parts(graph, parts, y @ y[rng.choice(len(y), parts, replace=False)].T)
    target = np.eye(parts)[label]
    inputs = np.hstack([y, np.ones((len(y), 1))])
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    for _ in range(300):  # softmax regression by gradient descent with momentum
        guess = inputs @ weights
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + inputs.T @ (target - guess) / len(y) - 1e-4 * weights
        weights = weights + 2.0 * speed
    router = Router(weights, parts)
    near = x[tested] @ x.T
    near[np.arange(len(tested)), tested] = -2
    true = np.argsort(-near, axis=1)[:, :5]
    place = router.ranked_parts(x)[:, 0]
    order = router.ranked_parts(x[tested]).argsort(axis=1)
    needed = np.take_along_axis(order, place[true], axis=1) + 1
    reached = [(needed <= p).mean() for p in range(1, parts + 1)]
    return router._replace(probes=int(np.searchsorted(reached, min(recall, reached[-1]))) + 1)


def nearest_rows(rows: DataFrame, ident: str, vector: str, is_query: Column, count: int = 5, sample: int = 4000) -> DataFrame:
    """The ``count`` nearest other rows by cosine of every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour as ``ident`` and ``score``, the
    cosine; ties go to the smaller id, where cosines equal to 12 decimals count as ties. Queries
    with fewer than ``count`` other rows of their length get all of them. Rows
    without a direction take no part. The router is fitted on at most ``sample`` rows;
    every row is searched. Vectors of another length than the sample's are compared with
    all others of their length.
    """
    spark = rows.sparkSession
    plain = rows.where(usable(vector)).select(F.col(ident).cast("long").alias("id"), F.col(vector).alias("vector"),
                                              is_query.alias("query"))
    picked = [r.vector for r in plain.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()]
    length = len(picked[0]) if picked else 0
    x = np.array([v for v in picked if len(v) == length], np.float64)
    parts = max(_PARTS, round(plain.count() ** 0.5 / _ROWS_ROOT))
    router = learn_router(x / np.linalg.norm(x, axis=1, keepdims=True), parts) if picked else None
    shared = spark.sparkContext.broadcast(router)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shared.value.weights.shape[1], np.int64)
        for batch in batches:
            total += np.bincount(shared.value.ranked_parts(unit_vectors(batch.column(0)))[:, 0], minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["part", "n"])

    # Rows in every part, to search as many parts as a query needs.
    held_rows = np.zeros(router.weights.shape[1] if picked else 0, np.int64)
    if picked:
        fitting = plain.where(F.size("vector") == length).select("vector")
        for row in fitting.mapInArrow(held, "part int, n long").groupBy("part").agg(F.sum("n").alias("n")).collect():
            held_rows[row["part"]] = row["n"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = shared.value
        for whole in batches:
            sizes = whole.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                if size == length:
                    ranked = router.ranked_parts(unit_vectors(batch.column("vector")))
                    # A query is in a part itself, so it needs one row more than it asks for.
                    enough = (np.cumsum(held_rows[ranked], axis=1) <= count).sum(axis=1) + 1
                    ranked = [r[:n] for r, n in zip(ranked.tolist(), np.maximum(enough, router.probes).tolist())]
                else:
                    ranked = [[-int(size)]] * batch.num_rows
                yield pa.record_batch([*batch.columns, pa.array(ranked, pa.list_(pa.int32()))],
                                      names=[*batch.schema.names, "parts"])

    placed = plain.mapInArrow(place, f"id long, vector {rows.schema[vector].dataType.simpleString()}, query boolean, parts array<int>")
    owned = placed.select("id", "vector", F.col("parts")[0].alias("part"), F.lit(False).alias("query"))
    asked = placed.where("query").select("id", "vector", F.explode("parts").alias("part"), "query")
    # One row per part: how many blocks of candidates and of queries it takes.
    sizes = owned.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / _ROWS).cast("int").alias("row_chunks")).join(
        asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / _QUERIES).cast("int").alias("query_chunks")), "part")
    both = owned.union(asked).join(sizes, "part")
    mine = F.when(F.col("query"), F.pmod(F.xxhash64("id"), "query_chunks")).otherwise(F.pmod(F.xxhash64("id"), "row_chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("query"), F.col("row_chunks")).otherwise(F.col("query_chunks")) - 1))
    dealt = both.withColumn("_mine", mine).withColumn("_other", other)
    block = F.when(F.col("query"), F.xxhash64("part", "_other", "_mine")).otherwise(F.xxhash64("part", "_mine", "_other"))

    def search(table: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
        ids, query = table.column("id").to_numpy(), table.column("query").to_numpy()
        vectors = table.column("vector").combine_chunks()
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
        for first, last in itertools.pairwise(begin.tolist()):
            x = unit_vectors(vectors.slice(first, last - first))
            asks, rows_here = np.flatnonzero(query[first:last]), np.flatnonzero(~query[first:last])
            if not len(asks) or not len(rows_here):
                continue
            rows_here = rows_here[np.argsort(ids[first + rows_here], kind="stable")]
            exact = x[asks] @ x[rows_here].T
            near = np.round(exact, 12)
            near[ids[first + asks][:, None] == ids[first + rows_here]] = -np.inf
            top = np.argsort(-near, axis=1, kind="stable")[:, :count]
            level, score = (np.take_along_axis(n, top, axis=1).ravel() for n in (near, exact))
            found = np.isfinite(level)
            out.append((np.repeat(ids[first + asks], top.shape[1])[found], ids[first + rows_here][top].ravel()[found], level[found], score[found]))
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "id", "level", "score"])

    found = map_groups(dealt.select("id", "vector", "query", block.alias("block")), "block", search, "query_id long, id long, level double, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("level"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(ident), "score")
