"""Shared parts of the similarity joins: groups split into blocks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root


def pair_blocks(rows: DataFrame, group: str, ident: str, chunk: int = 2048, worth: Column | None = None) -> DataFrame:
    """Deal the rows of every group into blocks, so that each pair of them meets in one block.

    A group is cut into chunks by a hash of ``ident``, and each pair of chunks is a block: a
    group of any size becomes tasks of bounded size, and no pair becomes a row. Adds
    ``block`` and ``side``: 2 where a chunk meets itself, else 0 or 1, where only pairs of
    different sides count. Groups of one row, or for which the aggregate ``worth`` is
    false, are left out.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), (F.lit(True) if worth is None else worth).alias("_worth"))
    sizes = sizes.where("_n > 1 and _worth").select(group, F.ceil(F.col("_n") / chunk).cast("int").alias("_chunks"))
    cut = rows.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64(ident), "_chunks").cast("int"))
    met = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    side = F.when(F.col("_own") == F.col("_other"), 2).otherwise((F.col("_own") > F.col("_other")).cast("int"))
    block = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return met.select(*rows.columns, block.alias("block"), side.alias("side"))


def map_groups(rows: DataFrame, key: str, apply: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to whole groups of equal ``key`` (a long), many groups at a time.

    ``apply`` gets a table sorted by the key and the positions where its groups begin, with
    the table's end. A task holds an Arrow batch and one group more, so groups must be bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(key).to_numpy()
            if not len(keys):
                continue
            changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            fresh = held and held[-1].column(key)[-1].as_py() != keys[0]
            if not len(changes) and not fresh:
                held.append(batch)
                continue
            cut = int(changes[-1]) if len(changes) else 0
            yield from whole([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        yield from whole(held)

    def whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [p for p in parts if p.num_rows]
        if parts:
            table = pa.Table.from_batches(parts).combine_chunks()
            keys = table.column(key).to_numpy()
            yield apply(table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]))

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 and links ``a[i]``-``b[i]``, the smallest node each can reach."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from every linked node, as ``(node, component)``.

    Links are replaced by links to smaller nodes, in alternating steps over larger and over
    smaller neighbours, until every component is a star around its smallest node. Both steps
    first find each node's smallest neighbour by an aggregation that combines before the
    shuffle, so a node with very many links is no single task. Every round is checkpointed.
    """
    checkpoint_root(links.sparkSession)

    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = frame.where("high <> low").distinct().checkpoint()
        return frame, tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges, mark = settled(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")))
    while mark[0]:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("m").alias("low"))
        edges, new = settled(small)
        if new == mark:
            break
        mark = new
    nodes = edges.select(F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component"))
    return nodes.distinct()
