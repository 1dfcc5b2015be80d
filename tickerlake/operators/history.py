"""Stored price histories side by side: their holes, and which ones move together.

All of it rests on one calendar, the distinct dates of all stored bars, which grows with time
but not with the number of tickers or bars.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import bar_date_key
from tickerlake.operators.analytics import with_ticker

_BLOCK_TICKERS = 256  # compared by one set of matrix products
_GROUPS = 16
_GROUP_TICKERS = 20_000  # at most, so that a task can hold two groups


def trading_days(stock_prices: DataFrame) -> DataFrame:
    """Every date on which any bar is stored, with ``day_no`` counting them from 1."""
    days = stock_prices.where("date is not null").select("date").distinct()
    # One row per trading day: a century has about 25,000, so one task can number them.
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("date")))


def price_gaps(stocks: DataFrame, stock_prices: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Unbroken runs of trading days without a bar between a ticker's first and last stored day.

    ``n_landed`` counts the days of a gap for which any landed response has a bar. Stored and
    landed bars are both reduced to days before they meet.
    """
    calendar = trading_days(stock_prices)
    stored = with_ticker(stock_prices.select("stock_id", "date").distinct(), stocks).select("ticker", "date", F.lit(1).alias("stored"))
    landed = price_feed.select(F.col("symbol").alias("ticker"), bar_date_key(F.col("ts")).alias("date")).distinct().join(
        stocks.select("ticker").distinct(), "ticker", "left_semi"
    ).withColumn("stored", F.lit(0))
    days = stored.unionByName(landed).groupBy("ticker", "date").agg(F.max("stored").alias("stored")).join(calendar, "date")

    # A stored day and the landed ones up to the next stored day share a number.
    number = F.sum("stored").over(Window.partitionBy("ticker").orderBy("day_no"))
    spans = days.withColumn("number", number).where("number > 0").groupBy("ticker", "number").agg(
        F.min("day_no").alias("before"), (F.count(F.lit(1)) - 1).alias("n_landed")
    )
    after = F.lead("before").over(Window.partitionBy("ticker").orderBy("number"))
    gaps = spans.withColumn("after", after).where("after > before + 1")
    first = calendar.select(F.col("date").alias("first_day"), (F.col("day_no") - 1).alias("before"))
    last = calendar.select(F.col("date").alias("last_day"), (F.col("day_no") + 1).alias("after"))
    return gaps.join(first, "before").join(last, "after").select(
        "ticker", "first_day", "last_day", (F.col("after") - F.col("before") - 1).cast("bigint").alias("n_days"), "n_landed"
    )


def trading_day_returns(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """``ticker``, ``day_no``, ``change``: the move of each close since the trading day just before.

    The last stored bar of a day gives its close. There is no row if either day has no close, or
    the earlier one is zero.
    """
    closes = with_ticker(stock_prices.where("date is not null and close is not null and not isnan(close)"), stocks).groupBy(
        "ticker", "date"
    ).agg(F.max_by("close", "price_id").alias("close")).join(trading_days(stock_prices), "date")
    line = Window.partitionBy("ticker").orderBy("day_no")
    earlier = F.when(F.lag("day_no").over(line) == F.col("day_no") - 1, F.lag("close").over(line))
    return closes.withColumn("earlier", earlier).where("earlier != 0").select(
        "ticker", "day_no", (F.col("close") / F.col("earlier") - 1).alias("change")
    )


class _Block(NamedTuple):
    """Some tickers' returns, and the best matches found for each so far (position, correlation, common days)."""

    first: int
    series: pa.Table
    medians: np.ndarray
    others: np.ndarray
    correlations: np.ndarray
    n_days: np.ndarray

    def keep_best(self, first: int, found: np.ndarray, n_days: np.ndarray) -> None:
        """Take over what beats the matches so far; of equal ones, those that came first stay."""
        rows = np.flatnonzero((found > self.correlations[:, -1:]).any(axis=1))
        if not len(rows):
            return
        new = np.where(np.isnan(found[rows]), -np.inf, found[rows])
        others = np.broadcast_to(np.arange(first, first + new.shape[1]), new.shape)
        columns = None
        for best, more in ((self.correlations, new), (self.others, others), (self.n_days, n_days[rows])):
            both = np.concatenate([best[rows], more], axis=1)
            if columns is None:
                columns = np.argsort(-both, axis=1, kind="stable")[:, :best.shape[1]]
            best[rows] = np.take_along_axis(both, columns, axis=1)


def _matrix(series: pa.Table, width: int) -> np.ndarray:
    """One row per ticker and one column per trading day, NaN where there is no return."""
    filled = np.full((len(series), width), np.nan)
    rows = np.repeat(np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy())
    filled[rows, pc.list_flatten(series["days"]).to_numpy()] = pc.list_flatten(series["changes"]).to_numpy()
    return filled


def _blocks(series: pa.Table, width: int, size: int, k: int) -> list[_Block]:
    found = []
    for first in range(0, len(series), size):
        part = series.slice(first, size)
        found.append(_Block(
            first, part, np.nanmedian(_matrix(part, width), axis=1, keepdims=True), np.zeros((len(part), k), np.int64),
            np.full((len(part), k), -np.inf), np.zeros((len(part), k), np.int64)))
    return found


def pairwise_correlations(
    left: np.ndarray, right: np.ndarray, left_medians: np.ndarray, right_medians: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of every row of ``left`` with every row of ``right``, and the days both have.

    It is NaN for pairs with fewer than ``min_days`` common days and where either side never changes on them.
    """
    has_l, has_r = ~np.isnan(left), ~np.isnan(right)
    n = (has_l.astype(np.float32) @ has_r.astype(np.float32).T).astype(np.int64)
    usable = n >= max(min_days, 2)
    if not usable.any():
        return np.full(n.shape, np.nan), n
    # Measured from each row's median, the sums below keep their digits, and constant rows are exactly zero.
    x = np.where(has_l, left - left_medians, 0.0)
    y = np.where(has_r, right - right_medians, 0.0)
    in_l, in_r = has_l.astype(float), has_r.astype(float)
    sum_x, sum_y, square_x, square_y = x @ in_r.T, in_l @ y.T, (x * x) @ in_r.T, in_l @ (y * y).T
    days = np.maximum(n, 1)
    spread_x, spread_y = square_x - sum_x**2 / days, square_y - sum_y**2 / days
    usable &= (square_x > 0) & (square_y > 0)
    # Where nearly all of a sum cancels, rounding could hide that a side is constant: look at the days themselves.
    unsure = usable & ((spread_x <= 1e-6 * square_x) | (spread_y <= 1e-6 * square_y))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    found[~usable] = np.nan
    for i, j in np.argwhere(unsure):
        common = has_l[i] & has_r[j]
        a, b = left[i, common], right[j, common]
        found[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return np.clip(found, -1, 1), n


def _compare(left: list[_Block], right: list[_Block], width: int, min_days: int) -> None:
    """Find the best matches between two lists of blocks, or within one that is given twice."""
    for i, a in enumerate(left):
        returns = _matrix(a.series, width)
        for b in right[i:] if left is right else right:
            found, n_days = pairwise_correlations(returns, _matrix(b.series, width), a.medians, b.medians, min_days)
            if a is b:
                # Each pair is there twice; one value serves both sides, and none is a ticker's own.
                found = np.where(np.tri(len(found), dtype=bool), found.T, found)
                np.fill_diagonal(found, np.nan)
            else:
                b.keep_best(a.first, found.T, n_days.T)
            a.keep_best(b.first, found, n_days)


def _matches(blocks: list[_Block], names: pa.ChunkedArray, others: pa.ChunkedArray) -> pa.Table:
    """The matches that the blocks hold, by name."""
    correlations = np.concatenate([b.correlations for b in blocks])
    rows, columns = np.nonzero(correlations > -np.inf)
    return pa.table({
        "ticker": names.take(pa.array(rows)), "other_ticker": others.take(pa.array(np.concatenate([b.others for b in blocks])[rows, columns])),
        "correlation": correlations[rows, columns], "n_days": np.concatenate([b.n_days for b in blocks])[rows, columns],
    })


def _n_groups(n_tickers: int) -> int:
    return max(1, min(_GROUPS, -(-n_tickers // _BLOCK_TICKERS)), -(-n_tickers // _GROUP_TICKERS))


def correlated_tickers(stocks: DataFrame, stock_prices: DataFrame, k: int = 5, min_days: int = 60) -> DataFrame:
    """For each ticker, the ``k`` others whose daily returns correlate most with its own.

    Every pair of tickers has to be compared. Tickers are dealt into a few groups, and a task compares
    two groups block by block with matrix products. So each ticker's returns are shuffled once per group, and what comes
    out is ``k`` rows per ticker and group, never all pairs. There are more groups only where a
    group would get too large for a task.
    """
    groups, block = _n_groups(stocks.select("ticker").distinct().count()), _BLOCK_TICKERS
    # With fewer returns than that, a ticker has no match.
    series = trading_day_returns(stocks, stock_prices).groupBy("ticker").agg(
        F.collect_list(F.struct("day_no", "change")).alias("line")
    ).where(F.size("line") >= max(min_days, 2)).select(
        "ticker", F.col("line.day_no").alias("days"), F.col("line.change").alias("changes"),
        F.pmod(F.xxhash64("ticker"), F.lit(groups)).cast("int").alias("own"),
    )
    met = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
        "ticker", "days", "changes", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def compare(groups_met: tuple[pa.Scalar, pa.Scalar], tickers: pa.Table) -> pa.Table:
        width = pc.max(pc.list_flatten(tickers["days"])).as_py() + 1
        tickers = tickers.sort_by("ticker")
        sides = [tickers.filter(pc.equal(tickers["own"], g)) for g in dict.fromkeys(g.as_py() for g in groups_met)]
        left, right = sides[0], sides[-1]
        blocks = [_blocks(side, width, block, max(k, 1)) for side in sides]
        _compare(blocks[0], blocks[-1], width, min_days)
        found = [_matches(blocks[0], left["ticker"], right["ticker"])] if len(left) else []
        if len(sides) > 1 and len(right):
            found.append(_matches(blocks[1], right["ticker"], left["ticker"]))
        return pa.concat_tables(found)

    # Comparing takes long for few rows, so the pairs of groups are spread over more partitions than their size would give.
    best = met.repartition(2 * groups**2, "low", "high").groupBy("low", "high").applyInArrow(
        compare, "ticker string, other_ticker string, correlation double, n_days bigint")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "other_ticker"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "rank", "other_ticker", "correlation", "n_days")
