"""Near-duplicate vectors by hashing to points of the E8 lattice.

In each of several tables a vector is projected at random to eight dimensions and rounded to
the nearest point of the E8 lattice, the densest packing there; it also visits the next
nearest points. Vectors that meet at a point are compared exactly, by cosine. With the
default settings a pair at cosine 0.98 meets nowhere about twice in a million, and closer
pairs less often.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.linking import components, local_components, map_groups, pair_blocks
from tickerlake.llm.text import mix
from tickerlake.session import checkpoint_root

TABLES = 8
VISITS = 2
SCALE = 5.0


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number below 0."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), s, t) in zip(pairs, itertools.product(itertools.combinations(range(8), 2), (1, -1), (1, -1))):
        row[i], row[j] = s, t
    halves = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    return np.concatenate([pairs, halves[(halves < 0).sum(axis=1) % 2 == 0]])


_STEPS = _shortest()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: the closer of the best in D8 and in D8 moved by 1/2."""

    def even(y: np.ndarray) -> np.ndarray:
        whole = np.rint(y)
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        off = (y - whole)[odd]
        worst = np.abs(off).argmax(axis=1)
        whole[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return whole

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


@lru_cache(maxsize=8)
def _projections(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(dimensions)
    wide = rng.normal(size=(TABLES, max(dimensions, 8), 8))
    turn = np.stack([np.linalg.qr(w)[0] for w in wide])[:, :dimensions]
    return turn * SCALE * np.sqrt(dimensions / 64), rng.uniform(0, 1, (TABLES, 1, 8))


def cells(x: np.ndarray) -> np.ndarray:
    """Hashes of the points that unit vectors visit: rows x tables x visits, the nearest point first."""
    turn, shift = _projections(x.shape[1])
    out = np.empty((len(x), TABLES, VISITS), np.int64)
    weight = np.random.default_rng(8).integers(1, 1 << 62, 8, dtype=np.uint64)
    for t in range(TABLES):
        p = x @ turn[t] + shift[t]
        home = nearest_point(p)
        # |p - home - step|^2 is least where this is largest.
        gain = 2 * (p - home) @ _STEPS.T - (_STEPS**2).sum(axis=1)
        near = np.argsort(-gain, axis=1, kind="stable")[:, : VISITS - 1]
        points = np.concatenate([home[:, None], home[:, None] + _STEPS[near]], axis=1)
        codes = (np.rint(points * 2).astype(np.int64).astype(np.uint64) * weight).sum(axis=2, dtype=np.uint64)
        out[:, t] = mix(codes + np.uint64(t)).view(np.int64)
    return out


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of equal-length finite vectors scaled to length 1, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vector: str):
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.when(whole, F.exists(vector, lambda x: x != 0)), F.lit(False))


def near_duplicates(rows: DataFrame, ident: str, vector: str, within: str, threshold: float = 0.98) -> DataFrame:
    """Link rows with equal ``within`` whose cosine is at least ``threshold``.

    Returns ``ident`` (a long), ``n_links`` (rows linked directly) and ``component_id`` (the
    smallest id reachable, itself included) for every row. Rows with a null ``within`` or a
    vector without a direction link with nothing. Equal vectors are compared once, as one.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    prints = [F.xxhash64(F.lit(salt), F.size(vector), vector) for salt in (1, 2)]
    slim = rows.select(ident, F.when(usable(vector) & F.col(within).isNotNull(), F.struct(within, *prints)).alias("_same"))
    slim = slim.checkpoint()
    copies = slim.where("_same is not null").groupBy("_same").agg(F.min(ident).alias("node"), F.count(F.lit(1)).alias("copies"))
    copies = copies.checkpoint()
    distinct = rows.join(copies.select(F.col("node").alias(ident), "copies"), ident)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                lengths = batch.column("vector").value_lengths().to_numpy()
                for length in np.unique(lengths):
                    part = batch.filter(pa.array(lengths == length))
                    seen = cells(unit_vectors(part.column("vector")))
                    index = pa.array(np.repeat(np.arange(len(seen)), TABLES * VISITS))
                    home = np.tile(np.arange(VISITS) == 0, len(seen) * TABLES)
                    yield pa.record_batch(
                        [*(part.column(c).take(index) for c in ("node", "copies", "within", "vector")), pa.array(seen.ravel()), pa.array(home)],
                        names=["node", "copies", "within", "vector", "cell", "home"])

    plain = distinct.select(F.col(ident).cast("long").alias("node"), "copies", F.xxhash64(within, F.size(vector)).alias("within"),
                            F.col(vector).alias("vector"))
    met = plain.mapInArrow(visit, f"node long, copies long, within long, vector {rows.schema[vector].dataType.simpleString()}, "
                                  "cell long, home boolean")
    blocks = pair_blocks(met.withColumn("group", F.xxhash64("within", "cell")), "group", "node")

    def compare(table: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
        node, weight, home, side, cell, kind = (table.column(c).to_numpy() for c in ("node", "copies", "home", "side", "cell", "within"))
        sizes = table.column("vector").combine_chunks().value_lengths().to_numpy()
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        x = np.zeros((len(node), sizes.max(initial=1)))
        for length in np.unique(sizes):
            x[sizes == length, :length] = unit_vectors(table.column("vector").combine_chunks().filter(pa.array(sizes == length)))
        for first, last in itertools.pairwise(begin):
            at = first + np.flatnonzero(home[first:last])
            if len(at) and last - first > 1:
                i, j = np.nonzero(x[at] @ x[first:last].T >= threshold)
                left.append(at[i])
                right.append(first + j)
        i, j = np.concatenate(left), np.concatenate(right)
        fits = (node[i] != node[j]) & ((side[i] == 2) | (side[i] != side[j])) & (cell[i] == cell[j]) & (kind[i] == kind[j])
        i, j = i[fits], j[fits]
        i, j = np.where(node[i] < node[j], i, j), np.where(node[i] < node[j], j, i)
        # A pair counts only at the first point where one of its vectors is at home and the other visits.
        rows_used, back = np.unique(np.concatenate([i, j]), return_inverse=True)
        own = np.zeros((len(rows_used), TABLES, VISITS), np.int64)
        for length in np.unique(sizes[rows_used]):
            same = sizes[rows_used] == length
            own[same] = cells(x[rows_used[same], :length])
        a, b = own[back[: len(i)]], own[back[len(i) :]]
        a_home, b_home = (b == a[:, :, :1]).any(axis=2), (a == b[:, :, :1]).any(axis=2)
        table_no = (a_home | b_home).argmax(axis=1)
        pick = np.arange(len(i))
        place = np.where(a_home[pick, table_no], a[pick, table_no, 0], b[pick, table_no, 0])
        counted = place == cell[i]
        pairs = np.unique(np.stack([node[i], node[j], cell[i], i, j])[:, counted], axis=1)
        once = np.ones(pairs.shape[1], bool)
        once[1:] = (pairs[:3, 1:] != pairs[:3, :-1]).any(axis=0)
        pi, pj = pairs[3, once], pairs[4, once]
        names, back = np.unique(np.concatenate([node[i], node[j]]), return_inverse=True)
        links = np.zeros(len(names), np.int64)
        np.add.at(links, np.searchsorted(names, node[pi]), weight[pj])
        np.add.at(links, np.searchsorted(names, node[pj]), weight[pi])
        parent = names[local_components(len(names), back[: len(i)], back[len(i) :])]
        return pa.record_batch([pa.array(names), pa.array(parent), pa.array(links)], names=["node", "parent", "links"])

    found = map_groups(blocks, "block", compare, "node long, parent long, links long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found, "node", "parent")
    per_copy = copies.join(links, "node", "left").join(reached, "node", "left").select(
        "_same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return slim.join(per_copy, "_same", "left").select(
        ident, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", ident).alias("component_id"))
