"""Texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from PartEnum signatures. Sets are put in size bands; within a band similar
sets differ in at most ``k`` shingles. The domain of all shingles is partitioned by a hash,
and the content of subsets of the partitions is enumerated as signatures:

* small sets: ``k + 3`` partitions and every choice of 3 of them. ``k`` differences leave
  three partitions untouched, so similar sets always share a signature.
* larger sets: partitions of about six shingles, each a signature, from as many independent
  partitionings as give 48. A pair at similarity 0.8 exactly leaves each untouched with a
  chance over a quarter, and shares none with a chance of about one in a million.

Sets that share a signature are compared exactly. No group of them is expanded into pairs:
every set is first compared with the one that stands for its groups, and only sets that are
then still in different components are compared with each other, if a sketch of their
difference allows a match.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.linking import components, map_groups, pair_blocks
from tickerlake.llm.membership import is_noted, matching_rows, note
from tickerlake.llm.memory import giving_back
from tickerlake.llm.text import blocks, mix, word_hashes
from tickerlake.session import checkpoint_root

WORDS = 5
PERCENT = 80
SIGNATURES = 48
_SKETCH_BITS = 1024
# Largest set size of each band; similar sets are in the same band or in neighbouring ones.
BANDS = [4, 7, 12, 20]
while BANDS[-1] < 1 << 40:
    BANDS.append(int(BANDS[-1] * 1.6))


def shingle_sets(words: np.ndarray, begin: np.ndarray) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, sorted. Fewer than five words are one shingle."""
    n = len(words) - WORDS + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(WORDS if n > 0 else 0):
        rolled = mix(rolled + words[k : k + n])
    for first, last in itertools.pairwise(begin.tolist()):
        if last - first >= WORDS:
            yield np.unique(rolled[first : last - WORDS + 1])
        elif last > first:
            short = np.array([last - first], np.uint64)
            for at in range(first, last):
                short = mix(short + words[at : at + 1])
            yield short
        else:
            yield np.empty(0, np.uint64)


def _contents(items: np.ndarray, slot: np.ndarray, slots: int, copies: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the items in every slot, and their number. Halves are summed apart, so sums are exact."""
    halves = [np.bincount(slot, np.tile((items >> np.uint64(s) & np.uint64(0xFFFFFFFF)).astype(np.float64), copies), slots) for s in (0, 32)]
    low, high = (h.astype(np.uint64) for h in halves)
    return mix(low + mix(high)), np.bincount(slot, minlength=slots)


def signatures(items: np.ndarray) -> np.ndarray:
    """Signatures of a set of shingle hashes, for its own band and, near the upper end, the next."""
    size, out = len(items), []
    band = int(np.searchsorted(BANDS, size))
    for level in (band, band + 1) if size * 100 // PERCENT > BANDS[band] else (band,):
        salt = np.uint64(level << 32)
        differ = 2 * BANDS[level] * (100 - PERCENT) // (100 + PERCENT)
        if differ <= 4:
            parts = differ + 3 if differ else 1
            content, _ = _contents(items, (mix(items + salt) % np.uint64(parts)).astype(np.int64), parts)
            chosen = np.array(list(itertools.combinations(range(parts), min(3, parts))))
            joined = salt + np.arange(len(chosen), dtype=np.uint64)
            for column in chosen.T:
                joined = mix(joined + content[column])
            out.append(joined)
            continue
        parts = math.ceil(BANDS[level] / 6)
        turns = math.ceil(SIGNATURES / parts)
        salts = salt + np.arange(turns, dtype=np.uint64)
        slot = (mix(items + salts[:, None]) % np.uint64(parts)).astype(np.int64) + parts * np.arange(turns)[:, None]
        used = np.arange(turns * parts) < max(SIGNATURES, parts if turns > 1 else 0)
        slot = slot.ravel()
        content, number = _contents(items, slot, turns * parts, turns)
        # Nearly empty partitions tell nothing, and others of the same set do their work.
        out.append(mix(content + salt + np.arange(turns * parts, dtype=np.uint64))[used[: len(content)] & (number >= 3)])
    return np.concatenate(out).view(np.int64)


def sketch(items: np.ndarray) -> bytes:
    """Whether an odd number of items falls on each of 1024 places.

    Two sets' sketches differ in at most as many places as the sets differ in items.
    """
    return np.packbits(np.bincount((items >> np.uint64(54)).astype(np.int64), minlength=_SKETCH_BITS) & 1).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id")
        for block in blocks(batch.column("text")):
            rows = []
            for items in shingle_sets(*word_hashes(block)):
                mark = [int(mix(np.array([(items * np.uint64(s)).sum() ^ (items >> np.uint64(7)).sum()]))[0].view(np.int64)) for s in (1, 3)]
                rows.append((len(items), *mark, sketch(items), signatures(items).tolist()) if len(items) else (0, 0, 0, b"", []))
            size, one, two, bits, signed = zip(*rows)
            yield pa.record_batch(
                [ids.slice(block.first, len(rows)), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(bits, pa.binary()), pa.array(signed, pa.list_(pa.int64()))],
                names=["id", "size", "one", "two", "sketch", "signatures"])


def _sets(noted: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the noted texts; the others are left out here, so that they need no shuffle."""
    for part in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
        batch = part.filter(pa.array(is_noted(noted.value, part.column("place").to_numpy())))
        for block in blocks(batch.column("text")):
            items = list(shingle_sets(*word_hashes(block)))
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in items])])
            values = pa.array(np.concatenate(items).view(np.int64))
            yield pa.record_batch([batch.column("id").slice(block.first, len(items)), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), values)], names=["id", "items"])


def _similar(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sets are similar, compared exactly."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    place, noted = note(needed, "id")
    placed = texts.select("id", "text", place.alias("place"))
    sets = placed.mapInArrow(giving_back(partial(_sets, noted)), "id long, items array<long>").checkpoint()
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _open_pairs(table: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
    """Pairs of a block's sets that are in different components and may be similar."""
    node, size, part, side = (table.column(c).to_numpy() for c in ("node", "size", "component", "side"))
    bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first, last in itertools.pairwise(begin):
        for i in range(first, last - 1):
            j = np.arange(i + 1, last)
            most = (size[i] + size[j]) * (100 - PERCENT) // (100 + PERCENT)
            j = j[(part[j] != part[i]) & (np.abs(size[j] - size[i]) <= most) & ((side[i] == 2) | (side[j] != side[i]))]
            most = (size[i] + size[j]) * (100 - PERCENT) // (100 + PERCENT)
            j = j[np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1) <= most]
            left.append(np.full(len(j), node[i]))
            right.append(node[j])
    i, j = np.concatenate(left), np.concatenate(right)
    pairs = np.unique(np.stack([np.minimum(i, j), np.maximum(i, j)]), axis=1)
    return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _linked(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For every text ``(id, text)`` its ``size``, the smallest id with an equal set, ``node``, and the smallest linked one,
    ``component``, both null for sets without shingles; and enough links ``(a, b)`` between nodes to connect all components.
    """
    checkpoint_root(texts.sparkSession)
    sets = texts.mapInArrow(giving_back(_describe), "id long, size long, one long, two long, sketch binary, signatures array<long>").checkpoint()
    same = sets.where("size > 0").groupBy("size", "one", "two").agg(F.min("id").alias("node"))
    nodes = sets.join(same.select(F.col("node").alias("id")), "id", "left_semi")
    signed = nodes.select(F.col("id").alias("node"), F.explode("signatures").alias("signature"))
    groups = signed.groupBy("signature").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    shared = signed.join(groups.select("signature", "first"), "signature").checkpoint()

    # Every set with the first of the group it shares most signatures with.
    nearest = shared.where("node <> first").groupBy("node", "first").count().groupBy("node").agg(
        F.max_by("first", F.struct("count", F.negative("first"))).alias("first"))
    links = _similar(texts, nearest.select(F.col("first").alias("a"), F.col("node").alias("b"))).checkpoint()
    reached = components(links, "a", "b")

    # What is left: sets of one group in different components.
    known = shared.select("signature", "node").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    blocks_left = pair_blocks(known, "signature", "node", worth=F.min("component") != F.max("component"))
    blocks_left = blocks_left.join(nodes.select(F.col("id").alias("node"), "size", "sketch"), "node")
    pairs = map_groups(blocks_left, "block", _open_pairs, "a long, b long").distinct().checkpoint()
    links = links.union(_similar(texts, pairs)).checkpoint()
    reached = components(links, "a", "b")

    whole = same.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return sets.drop("sketch", "signatures").join(whole, ["size", "one", "two"], "left").select("id", "size", "node", "component"), links


def similar_texts(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``ident`` (a long), ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every row.

    Words are separated by white space and compared without regard to ASCII capitals. Null
    and empty texts have no shingles and link with nothing. Equal sets are one set.
    """
    sets, _ = _linked(docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("text")))
    return sets.select(F.col("id").alias(ident), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def distinct_texts(docs: DataFrame, ident: str, first: str, text: str = "text") -> DataFrame:
    """The ``ident`` (a unique long) of rows to keep: no two are similar, and every other row is similar to one of them.

    Of every component the row with the smallest ``first`` stays, and only the rows similar to it go: a chain of links can
    end far from where it begins. The rows between are linked anew without them, until none is left. From then on
    the row that stays is drawn by a hash, so that a long chain falls into many parts at once.
    """
    rows = docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("text"), F.struct(
        F.col(first).isNull().alias("none"), F.col(first).alias("first"), F.col(ident).cast("long").alias("id")).alias("rank"))
    kept = None
    while True:
        texts = rows.select("id", "text")
        sets, links = _linked(texts)
        sets = sets.checkpoint()
        heads = sets.where("size > 0").join(rows.select("id", "rank"), "id").groupBy("component", "node").agg(F.min("rank").alias("rank"))
        heads = heads.checkpoint()
        leads = heads.groupBy("component").agg(F.min_by("node", "rank").alias("lead"), F.min("rank").alias("best"))
        stay = leads.select(F.col("best.id").alias(ident)).union(sets.where("size = 0").select("id")).checkpoint()
        kept = stay if kept is None else kept.union(stay)
        pairs = heads.join(leads.select("component", "lead"), "component").where("node <> lead").select(
            F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b"), F.col("rank.id").alias("id")).checkpoint()
        links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        unsure = pairs.join(links, ["a", "b"], "left_anti").checkpoint()
        left = unsure.join(_similar(texts, unsure.select("a", "b")), ["a", "b"], "left_anti").select("id").checkpoint()
        if left.isEmpty():
            return kept
        every = docs.select(F.col(ident).cast("long").alias("id"), F.col(text).alias("text"))
        # Few rows are left, and later rounds read them often, so they are written once.
        rows = matching_rows(every, "id", left).withColumn("rank", F.struct(F.xxhash64("id").alias("first"), "id")).checkpoint()
