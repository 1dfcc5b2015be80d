"""Fill-in-the-middle examples: a text's middle moved to its end, behind markers.

A text is cut between words, at two places drawn from a digest of its key, so the same
document gives the same example on every run and cluster. Its parts follow each other as
prefix, suffix, middle ("psm") or as suffix, prefix, middle ("spm"); the rest stay "plain".

Where a cut falls is looked up in a learned index of all boundaries of a block of texts:
straight lines predict a boundary's offset from its rank, within a fixed error, and one
signed byte for each boundary holds what its line misses by. That is an eighth of the offsets'
own size, and every lookup is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import SPACE, Block, blocks, with_kept

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
_ERROR = 126


class RankIndex:
    """Ascending offsets by rank, as straight lines and the difference of each offset from its line."""

    def __init__(self, offsets: np.ndarray):
        first, slopes, span = [0], [], 1024
        while True:
            at = first[-1]
            # The slopes that keep all offsets so far within the error, for ever more of them.
            while True:
                steps = np.arange(1, min(span, len(offsets) - at))
                rise = offsets[at + 1 : at + span] - offsets[at]
                low = np.maximum.accumulate((rise - _ERROR) / steps)
                high = np.minimum.accumulate((rise + _ERROR) / steps)
                fits = int(np.searchsorted(low > high, True))
                if fits < len(steps) or at + span >= len(offsets):
                    break
                span *= 2
            slopes.append((low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0)
            if at + fits + 1 >= len(offsets):
                break
            first.append(at + fits + 1)
            span = max(1024, 2 * fits)
        self.first, self.slopes = np.array(first), np.array(slopes)
        self.base = offsets[self.first]
        self.missed = np.zeros(len(offsets), np.int8)
        self.missed = (offsets - self.offsets(np.arange(len(offsets)))).astype(np.int8)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        predicted = self.base[line] + np.rint(self.slopes[line] * (ranks - self.first[line])).astype(np.int64)
        return predicted + self.missed[ranks]


def boundaries(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all places between units, and the rank at which each text begins.

    A unit is a word with the white space before it, or white space that ends a text.
    Units fill their text, so a text begins where the one before it ends.
    """
    data, offsets = block.data, block.offsets
    solid = ~SPACE[data]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = solid
    ends[1:-1] &= ~solid[1:]
    ends[offsets] = True
    ends[0] = True
    places = np.flatnonzero(ends)
    return places, np.searchsorted(places, offsets)


def _draws(key: Column, seed: int) -> Column:
    """Four numbers below 2^32 that the key and the seed decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def transform(docs: DataFrame, ident: str = "doc_id", keep: tuple[str, ...] = (), text: str = "text", seed: int = 42,
              moved_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """``keep``, ``n`` (units of the text), ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` for every row.

    ``moved_percent`` of the texts get their middle moved, ``spm_percent`` of these in the "spm" form. Null texts count as
    empty. Empty texts and those that contain a marker stay plain, with null ``prefix_chars`` and ``middle_chars``.
    Rows with equal keys draw alike; a null key draws like an empty one.
    """
    keep, schema = with_kept(docs, keep, "n long, form string, output string, prefix_chars long, middle_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, draws = batch.columns[len(keep):]
            for block in blocks(texts):
                own = slice(block.first, block.first + len(block.offsets) - 1)
                drawn = draws[own].flatten().to_numpy().reshape(-1, 4)
                places, begin = boundaries(block)
                index, n = RankIndex(places), np.diff(begin)
                cuts = np.sort(drawn[:, :2] % (n[:, None] + 1), axis=1) + begin[:-1, None]
                cuts = index.offsets(cuts.ravel()).reshape(-1, 2)
                # Code points before every byte; continuation bytes of UTF-8 start none.
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                forms, outputs = [], []
                for i, (low, high) in enumerate(cuts.tolist()):
                    first, last = int(block.offsets[i]), int(block.offsets[i + 1])
                    whole = block.data[first:last].tobytes()
                    prefix, middle, suffix = whole[: low - first], whole[low - first : high - first], whole[high - first :]
                    if not whole or drawn[i, 2] % 100 >= moved_percent or any(m in whole for m in _MARKS):
                        forms.append("plain")
                        outputs.append(whole)
                    elif drawn[i, 3] % 100 < spm_percent:
                        forms.append("spm")
                        outputs.append(b"".join([_MARKS[1], suffix, _MARKS[0], prefix, _MARKS[2], middle]))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join([_MARKS[0], prefix, _MARKS[1], suffix, _MARKS[2], middle]))
                plain = np.array([f == "plain" for f in forms])
                made = [pa.array(n), pa.array(forms), pa.array(outputs, pa.binary()).cast(pa.string()),
                        pa.array(chars[cuts[:, 0]] - chars[block.offsets[:-1]], mask=plain),
                        pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], mask=plain)]
                yield pa.record_batch([*(c[own] for c in batch.columns[:len(keep)]), *made], names=schema.fieldNames())

    return docs.select(*keep, F.col(text), _draws(F.col(ident), seed)).mapInArrow(run, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that ``transform`` made ``output`` from."""
    moved = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    inner, outer = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX)), F.length(F.lit(PREFIX))
    halves = F.split(moved, inner, 2)
    one, two = F.substr(F.get(halves, F.lit(0)), outer + 1), F.get(halves, F.lit(1))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
