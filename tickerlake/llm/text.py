"""Words of whole text columns as NumPy arrays, read straight from Arrow's UTF-8 buffers.

Blocks bound the memory of the intermediate arrays, not the text: a text longer than a
block is a block of its own, so every text is processed whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256, dtype=np.uint8)
# ASCII capitals to small letters; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Space and the control characters 9 to 13 separate words.
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Consecutive texts of a column: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


def blocks(texts: pa.Array, max_rows: int = 1 << 30) -> Iterator[Block]:
    """Cut a string column into blocks of about ``BLOCK_BYTES``; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        fits = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(first + 1, fits), first + max_rows, len(texts))
        yield Block(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse."""
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(n + 1, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Words(NamedTuple):
    """The words of a block: hashes of their lower-cased bytes, where each begins and ends in ``data``,
    and where each text's words begin: those of text ``i`` are ``begin[i]`` to ``begin[i + 1]`` - 1.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begin: np.ndarray


def words(block: Block, between: np.ndarray = SPACE) -> Words:
    """The words of a block, which are separated by the bytes that ``between`` marks."""
    data, offsets = block.data, block.offsets
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    solid = ~between[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[0] = True
    before[1:] = ~solid[:-1]
    after = np.empty(n, bool)
    after[-1] = True
    after[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    power, inverse = powers(1 << (n - 1).bit_length() if n > 1 else 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a block, and where each text's words begin, as in ``Words``."""
    found = words(block)
    return found.hashes, found.begin


def with_kept(rows: DataFrame, keep: Iterable[str], made: str) -> tuple[list[str], StructType]:
    """The columns to carry along and the schema with the ``made`` ones (as DDL) after them.

    A column that has the name of a made one is not carried along: the made one replaces it.
    """
    fields = StructType.fromDDL(made)
    keep = [c for c in dict.fromkeys(keep) if c not in fields.names]
    return keep, StructType([rows.schema[c] for c in keep] + fields.fields)
