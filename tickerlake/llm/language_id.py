"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. One binary classifier per bit, over the
character n-grams of the text, predicts that bit; the language whose codeword has the
smallest loss, each bit weighted by how reliable its classifier is, wins. A text whose two
best languages are nearly as good is flagged as ambiguous.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.memory import giving_back
from tickerlake.llm.text import LOWER, Block, blocks, mix, with_kept

SLOTS = 1 << 12
UNKNOWN = "und"
_BLOCK_ROWS = 128
_BYTES = np.arange(256)
# Bytes of ASCII letters and of all letters beyond ASCII.
_LETTER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    center: np.ndarray  # slots
    weights: np.ndarray  # slots x bits
    trust: np.ndarray  # bits: how much a bit counts


def codewords(count: int, bits: int = 31, tries: int = 200) -> np.ndarray:
    """Codewords for ``count`` languages: the seeded random code with the largest least distance."""
    best, widest = np.ones((count, bits), np.int8), -1
    rng = np.random.default_rng(count)
    for _ in range(tries):
        code = rng.choice(np.array([-1, 1], np.int8), (count, bits))
        apart = (bits - code.astype(int) @ code.T) // 2 + bits * np.eye(count, dtype=int)
        if apart.min() > widest:
            best, widest = code, apart.min()
    return best


def ngram_profile(block: Block) -> np.ndarray:
    """One unit vector per text: square roots of the counts of its hashed 1- to 4-grams of bytes.

    Capitals count as small letters and every run of other characters as one space.
    """
    data, rows = LOWER[block.data], len(block.offsets) - 1
    owner = np.repeat(np.arange(rows), np.diff(block.offsets))
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data = np.where(latin, data + 32, data)  # the capitals of Latin-1
    letter = _LETTER[data]
    stays = letter.copy()
    stays[1:] |= letter[:-1]
    data, owner = np.where(letter, data, 32)[stays].astype(np.uint64), owner[stays]
    counts = np.zeros(rows * SLOTS)
    gram = np.zeros(len(data), np.uint64)
    for n in range(1, 5):
        if len(data) < n:
            break
        gram = (gram[: len(data) - n + 1] << np.uint64(8)) | data[n - 1 :]
        inside = owner[n - 1 :] == owner[: len(data) - n + 1]
        slot = (mix(gram + np.uint64(n << 40)) >> np.uint64(52)).astype(np.int64)
        counts += np.bincount((owner[n - 1 :] * SLOTS + slot)[inside], minlength=rows * SLOTS)
    out = np.sqrt(counts.reshape(rows, SLOTS)).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def invert_root(matrix: np.ndarray, step: int = 256) -> None:
    """Replace a symmetric positive definite matrix by the inverse of its Cholesky factor.

    It is done in place, a few rows or columns at a time, where NumPy's own functions hold several copies of the matrix.
    """
    cuts = range(0, len(matrix), step)
    for at in cuts:
        now, below = slice(at, at + step), slice(at + step, None)
        matrix[at:, now] -= matrix[at:, :at] @ matrix[now, :at].T
        matrix[now, now] = np.linalg.cholesky(matrix[now, now])
        matrix[below, now] = np.linalg.solve(matrix[now, now], matrix[below, now].T).T
        matrix[now, below] = 0
    for at in cuts:
        now = slice(at, at + step)
        matrix[now, :at] = -np.linalg.solve(matrix[now, now], matrix[now, :at] @ matrix[:at, :at])
        matrix[now, now] = np.linalg.inv(matrix[now, now])


def fit(docs: DataFrame, max_examples: int = 4000, ridge: float = 0.3) -> Model | None:
    """Learn from at most ``max_examples`` rows of ``docs(doc_id, text, lang)``.

    The sample takes the languages in turn, each by the hash of the document's id, so rare
    languages are as well covered as common ones. Rows without text or language are left
    out; ``None`` is returned when nothing is left.
    """
    known = docs.where("text is not null and lang is not null and doc_id is not null").withColumnRenamed("lang", "label")
    picked = known.groupBy("doc_id").agg(F.min("label").alias("label")).withColumn("position", F.xxhash64("doc_id"))
    # Ranked within slices first, so that no task ranks a whole language: what is left of it is bounded.
    for groups in (["label", F.pmod("position", F.lit(1024))], ["label"]):
        turn = F.row_number().over(Window.partitionBy(*groups).orderBy("position", "doc_id"))
        picked = picked.withColumn("turn", turn).where(F.col("turn") <= max_examples)
    picked = picked.orderBy("turn", "label").limit(max_examples).select("doc_id", "label")
    # A repeated id counts once, however many rows have it.
    examples = (
        known.select("doc_id", "label", "text").join(F.broadcast(picked), ["doc_id", "label"])
        .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Mapped to a file, the profiles leave the memory to the kernel, which is as large.
        names, x = [], np.asarray(np.memmap(tempfile.TemporaryFile(), np.float32, "w+", shape=(max_examples, SLOTS)))
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK_ROWS):
                profile = ngram_profile(block)
                x[len(names) + block.first :][: len(profile)] = profile
            names += batch.column("label").to_pylist()
        if not names:
            return
        languages = sorted(set(names))
        codes = codewords(len(languages))
        x = x[: len(names)]
        center = x.mean(axis=0)
        x -= center
        target = codes[np.searchsorted(languages, names)].astype(np.float32)
        # Regularised least squares for all bits at once, solved over the examples. The ridge keeps
        # the kernel well conditioned, so single precision is enough and halves the memory.
        kernel = x @ x.T
        kernel[np.diag_indices_from(kernel)] += ridge
        invert_root(kernel)
        dual = kernel.T @ (kernel @ target)
        # Errors of each example when it is left out, from the same solution.
        right = np.sign(target - dual / np.einsum("ij,ij->j", kernel, kernel)[:, None]) == target
        trust = np.clip(right.mean(axis=0) * 2 - 1, 0.01, 1)
        packed = [languages, codes.ravel(), center, (x.T @ dual).ravel(), trust]
        yield pa.record_batch(
            [pa.array([packed[0]]), *(pa.array([np.asarray(p, np.float64).tolist()]) for p in packed[1:])],
            names=["languages", "codes", "center", "weights", "trust"],
        )

    schema = "languages array<string>, codes array<double>, center array<double>, weights array<double>, trust array<double>"
    found = examples.repartition(1).sortWithinPartitions("doc_id").mapInArrow(giving_back(learn), schema).collect()
    if not found:
        return None
    row, count = found[0], len(found[0].languages)
    return Model(
        list(row.languages), np.reshape(row.codes, (count, -1)), np.array(row.center, np.float32),
        np.reshape(row.weights, (SLOTS, -1)).astype(np.float32), np.array(row.trust),
    )


def identify(docs: DataFrame, model: Model | None, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row.

    A text that is null or has no letter gets ``und``, score 0 and is ambiguous; so does
    every text when there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep, schema = with_kept(docs, keep, "lang_pred string, score double, ambiguous boolean")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names = np.full(batch.num_rows, UNKNOWN, object)
            scores, unsure = np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            for block in blocks(batch.column(text), _BLOCK_ROWS) if m else ():
                bits = (ngram_profile(block) - m.center) @ m.weights
                loss = np.stack([np.logaddexp(0, -4 * bits * code) @ m.trust for code in m.codes], axis=1)
                chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
                chance /= chance.sum(axis=1, keepdims=True)
                ranked = np.sort(chance, axis=1)
                rows = slice(block.first, block.first + len(chance))
                has = np.array([_has_letter(block, i) for i in range(len(chance))], bool)
                names[rows] = np.where(has, np.array(m.languages, object)[chance.argmax(axis=1)], UNKNOWN)
                scores[rows] = np.where(has, ranked[:, -1], 0)
                second = ranked[:, -2] if chance.shape[1] > 1 else 0
                unsure[rows] = ~has | (ranked[:, -1] - second < 0.2)
            yield pa.record_batch(
                [*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)],
                names=[*keep, "lang_pred", "score", "ambiguous"],
            )

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(giving_back(apply), schema)


def _has_letter(block: Block, i: int) -> bool:
    data = block.data[block.offsets[i] : block.offsets[i + 1]]
    if (_LETTER[LOWER[data]] & (data < 128)).any():
        return True
    return bool((data >= 128).any()) and any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))
