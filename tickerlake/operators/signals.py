"""How well one month's figures foretold the next month's returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGNALS = ("monthly_return", "net_change", "n_articles", "avg_sentiment")


def _centred_rank(value: str):
    """A row's rank by ``value`` in its signal and month, less the mean rank; equal values share theirs."""
    group = Window.partitionBy("signal", "month")
    ties = F.count(F.lit(1)).over(Window.partitionBy("signal", "month", value))
    return F.rank().over(group.orderBy(value)) + (ties - 1) / 2 - (F.count(F.lit(1)).over(group) + 1) / 2


def signal_strength(panel: DataFrame) -> DataFrame:
    """Spearman's correlation across tickers of each signal with the return of the month after.

    ``panel`` has one row per ticker and month (``yyyyMM``). Values count as equal if they are so
    to nine places. The correlation is null where either side is the same for all tickers.
    A month's ranks are made from one short row per ticker.
    """
    line = Window.partitionBy("ticker").orderBy("month")
    next_month = F.when(F.col("month") % 100 == 12, F.col("month") + 89).otherwise(F.col("month") + 1)
    outcome = F.when(F.lead("month").over(line) == next_month, F.lead("monthly_return").over(line))
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("signal"), F.round(F.col(name).cast("double"), 9).alias("value")) for name in SIGNALS
    ]))
    pairs = panel.withColumn("outcome", F.round(outcome, 9)).where("outcome is not null").select("month", "outcome", values.alias("s"))
    ranked = pairs.select("month", "outcome", "s.*").where("value is not null").select(
        "signal", "month", _centred_rank("value").alias("x"), _centred_rank("outcome").alias("y")
    )
    total = lambda a, b: F.sum(F.col(a) * F.col(b))
    return ranked.groupBy("signal", "month").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.try_divide(total("x", "y"), F.sqrt(total("x", "x") * total("y", "y"))).alias("rank_correlation"),
    ).where("n_tickers >= 2")
