"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every coordinate has its own learning rate, and the
L1 term keeps most weights at exactly zero, so the weights that remain are a small table
that is broadcast to score any number of texts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.memory import giving_back
from tickerlake.llm.text import blocks, mix, with_kept, word_hashes

BITS = 22
_BIAS = -1
_STEP = 1 << 18


def features(words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs with one word skipped; with the text each belongs to."""
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    hashed, owners = [words], [owner]
    for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
        inside = owner[gap:] == owner[:-gap]
        pair = mix(words[:-gap] * np.uint64(3) + words[gap:] * np.uint64(7) + np.uint64(salt))
        hashed.append(pair[inside])
        owners.append(owner[gap:][inside])
    slots = (np.concatenate(hashed) >> np.uint64(64 - BITS)).astype(np.int64)
    return slots, np.concatenate(owners)


def _store_features(batches: Iterator[pa.RecordBatch], file: IO[bytes]) -> Iterator[tuple[int, float]]:
    """Write the distinct features of every text one after another; for each, the bytes written and its label."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            slots, owner = features(*word_hashes(block))
            order = np.argsort(owner, kind="stable")
            cut = np.searchsorted(owner[order], np.arange(len(block.offsets)))
            for i in range(len(block.offsets) - 1):
                own = np.unique(slots[order[cut[i] : cut[i + 1]]]).astype(np.int32)
                yield file.write(own.tobytes()), float(labels[block.first + i])


def learn(batches: Iterator[pa.RecordBatch], alpha=2.0, beta=1.0, l1=3.0, l2=0.1, epochs=2) -> Iterator[pa.RecordBatch]:
    """Weights ``(slot, weight)`` from batches of ``(text, label)``, learned in their order.

    Each epoch reads the texts' features from a file, as in memory they would take more than the model.
    """

    def weights(zi, ni, index):
        shrunk = np.where(index < 0, zi, np.sign(zi) * np.maximum(np.abs(zi) - l1, 0))
        return -shrunk / ((beta + np.sqrt(ni)) / alpha + l2)

    with tempfile.TemporaryFile() as stored:
        seen = list(_store_features(batches, stored))
        if not seen:
            return
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        for _ in range(epochs):
            stored.seek(0)
            for size, label in seen:
                index = np.append(np.frombuffer(stored.read(size), np.int32), _BIAS)
                zi, ni = z[index], n[index]
                w = weights(zi, ni, index)
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                n[index] = ni + slope * slope
                z[index] = zi + slope - (np.sqrt(ni + slope * slope) - np.sqrt(ni)) / alpha * w
    for at in range(0, 1 << BITS, _STEP):
        index = at + np.flatnonzero(z[at : at + _STEP])  # all others have weight 0
        w = weights(z[index], n[index], index)
        yield pa.record_batch([pa.array(index[w != 0]), pa.array(w[w != 0])], names=["slot", "weight"])
    bias = np.array([_BIAS])
    yield pa.record_batch([pa.array(bias), pa.array(weights(z[bias], n[bias], bias))], names=["slot", "weight"])


def train(examples: DataFrame, **settings: float) -> DataFrame:
    """Weights ``(slot, weight)`` learned from ``(text, label)`` rows, label 0 or 1, with the settings of ``learn``.

    The rows are learned one after another in one task: pass a sample of bounded size, in
    a column ``position`` that fixes their order. Slot -1 is the bias. Without rows there are no weights.
    """
    ordered = examples.select("text", "label", "position").repartition(1).sortWithinPartitions("position")
    return ordered.mapInArrow(giving_back(partial(learn, **settings)), "slot long, weight double")


def score(docs: DataFrame, weights: list[tuple[int, float]], text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` and a ``score`` from 0 to 1 for every row; null and empty texts get the bias alone."""
    # Arrays take a tenth of the tuples' memory in every worker.
    table = np.array(sorted(weights), np.dtype([("slot", np.int64), ("weight", np.float64)]))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    keep, schema = with_kept(docs, keep, "score double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias = shared.value["weight"][shared.value["slot"] == _BIAS].sum()
        used = shared.value[(shared.value["slot"] != _BIAS) & (shared.value["weight"] != 0)]
        slot, weight = used["slot"].copy(), used["weight"].copy()
        # Most features have no weight, which one byte for each tells.
        weighted = np.zeros(1 << BITS, bool)
        weighted[slot] = True
        for batch in batches:
            sums = np.full(batch.num_rows, bias)
            for block in blocks(batch.column(text)):
                slots, owner = features(*word_hashes(block))
                hit = weighted[slots]
                # A feature counts once for a text, however often it occurs there.
                once = np.unique(owner[hit] << BITS | slots[hit])
                np.add.at(sums, block.first + (once >> BITS), weight[np.searchsorted(slot, once & ((1 << BITS) - 1))])
            out = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(out)], names=[*keep, "score"])

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(giving_back(apply), schema)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> list[tuple[int, float]]:
    """Learn from at most ``max_examples`` documents of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks.

    The sample is the rows with the smallest hashes of their id; rows without a label are
    left out. Without any labelled row there are no weights, with which every score is 0.5.
    """
    picked = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
        .withColumn("position", F.xxhash64("doc_id"))
        .orderBy("position", "doc_id").limit(max_examples)
    )
    # A repeated id counts once, however many rows have it.
    examples = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .groupBy("doc_id", "label", "position").agg(F.min("text").alias("text"))
    )
    return [(r.slot, r.weight) for r in train(examples).collect()]
