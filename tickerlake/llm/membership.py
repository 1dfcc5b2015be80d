"""Rows of wide tables picked by a set of keys, without a shuffle of the rest.

The keys are first noted in a bit map of fixed size, which every task gets: rows whose key falls
on no noted place are settled where they are read. Only the others take part in an exact
join. With very many keys the map fills up and saves less, but the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 25
# Bytes of one of Spark's bitmaps.
_CHUNK = 4096


def note(keys: DataFrame, key: str) -> tuple[Column, Broadcast]:
    """The place of a row's ``key`` in the bit map, and the bit map with all ``keys`` noted."""
    place = F.pmod(F.xxhash64(key), F.lit(_BITS))
    numbered = keys.select((place + 1).alias("place"))
    maps = numbered.groupBy(F.bitmap_bucket_number("place").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros(_BITS // 8, np.uint8)
    for row in maps.collect():
        bits[(row["chunk"] - 1) * _CHUNK :][:_CHUNK] = np.frombuffer(row["bits"], np.uint8)
    return place, keys.sparkSession.sparkContext.broadcast(bits)


def is_noted(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the keys at these places may be among the noted ones; certain where it is false."""
    return (bits[places >> 3] >> (places & 7)) & 1 == 1


def _noted(keys: DataFrame, key: str) -> Column:
    place, shared = note(keys, key)

    @F.arrow_udf("boolean")
    def noted(places: pa.Array) -> pa.Array:
        return pa.array(is_noted(shared.value, places.to_numpy()))

    return noted(place)


def matching_rows(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``keys(key)``."""
    return rows.where(_noted(keys, key)).join(keys, key, "left_semi")


def other_rows(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in ``keys(key)``. ``rows`` are read twice."""
    noted = _noted(keys, key)
    return rows.where(~noted).unionByName(rows.where(noted).join(keys, key, "left_anti"))
