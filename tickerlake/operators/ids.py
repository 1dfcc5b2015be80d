"""Unique, increasing keys for appended rows.

New keys are ``max(stored key) + rank`` where ``rank`` is the row's 1-based
position in a total load order. The rank is computed without gathering rows in
one task: rows are range-partitioned and sorted, each partition's size is
counted, and each row adds the sizes of the partitions before it to its offset
within its own partition. The sorted frame is checkpointed between the two
passes so both see the same partition layout, even if executors are lost. Since
the order is total, the ranks do not depend on partition counts or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root

_OFFSET_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_rank(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add the 1-based global position of each row in ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    marked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _OFFSET_BITS)
    sizes = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, tiny frame, so one task and a broadcast are safe.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _OFFSET_BITS) - 1))
    return (
        marked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + local + 1).cast("bigint"))
        .drop("_mid", "_part", "_before")
    )


def assign_ids(df: DataFrame, order: list[Column | str], max_stored: int, name: str) -> DataFrame:
    """Add key column ``name``: ``max_stored`` plus the row's rank in ``order``."""
    return with_rank(df, order, "_rank").withColumn(
        name, (F.lit(max_stored).cast("bigint") + F.col("_rank")).cast("bigint")
    ).drop("_rank")
