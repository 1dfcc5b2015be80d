"""Shards of nearly equal size in which groups that belong together are never split.

Longest-processing-time scheduling: units are sorted by size, and each goes to the shard
with the least load so far, taken from a heap. Groups larger than a small fraction of a
shard are units of their own; all others are first gathered, by a hash of their key, into a
fixed number of bundles. The number of units is therefore bounded by the shard count, not by
the data, and the shards' sizes differ by little more than one bundle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root

_BUNDLES_PER_SHARD = 512
_SLOT_ROWS = 20_000


def schedule(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """The shard of each ``(unit, size)``: largest first, always to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def assign_shards(rows: DataFrame, shards: int, group: str = "group", size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, a gapless position in the shard from 0.

    Rows with equal ``group`` share a shard; null groups are one group. A group larger than
    a fair share of the whole still stays together and has a shard nearly to itself. The
    input is checkpointed once, so pass only the columns that are needed.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    bundles = shards * _BUNDLES_PER_SHARD
    rows = rows.withColumn("_bundle", F.pmod(F.xxhash64(group), F.lit(bundles)).cast("string")).checkpoint()
    groups = rows.groupBy("_bundle", group).agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    total, count = rows.agg(F.sum(size), F.count(F.lit(1))).first()
    if not count:
        return rows.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).drop("_bundle")
    # At most `bundles` groups can be as large as this, so units never outnumber 2 * bundles.
    large = F.col("_bytes") * bundles >= F.lit(total)
    unit = F.when(large, F.concat_ws(":", "_bundle", F.xxhash64(group))).otherwise(F.col("_bundle"))
    units = groups.groupBy(unit.alias("_unit")).agg(F.sum("_bytes").alias("_bytes")).collect()
    placed = spark.createDataFrame(
        list(schedule([(u["_unit"], u["_bytes"]) for u in units], shards).items()), "_unit string, shard int"
    )
    # Bounded by the shard count as well: both maps are small enough to broadcast.
    own = F.broadcast(placed.where("_unit like '%:%'").select(F.col("_unit").alias("_own"), F.col("shard").alias("_alone")))
    shared = F.broadcast(placed.where("_unit not like '%:%'").select(F.col("_unit").alias("_bundle"), F.col("shard").alias("_with")))
    sharded = (
        rows.withColumn("_own", F.concat_ws(":", "_bundle", F.xxhash64(group)))
        .join(own, "_own", "left").join(shared, "_bundle", "left")
        .withColumn("shard", F.coalesce("_alone", "_with")).drop("_own", "_bundle", "_alone", "_with")
    )
    # Slots: rows are numbered within small parts of a shard, after the sizes of the parts before.
    parts = max(1, count // (shards * _SLOT_ROWS))
    sharded = sharded.withColumn("_part", F.pmod(F.xxhash64(*rows.drop("_bundle").columns), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sharded.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_part").orderBy(*rows.drop("_bundle").columns)
    return (
        sharded.withColumn("_row", F.row_number().over(within)).join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_part", "_row", "_start")
    )
