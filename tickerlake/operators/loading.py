"""Steps of the loading runs: resolving tickers, finding unseen rows, capping and claiming."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import months_back_key
from tickerlake.functions.dates import _key
from tickerlake.operators.ids import assign_ids, with_rank
from tickerlake.session import checkpoint_root
from tickerlake.sources import feeds

DEFAULT_AS_OF = dt.date(2024, 12, 31)
LOOKBACK_MONTHS = 6
BROADCAST_SYMBOLS = 500_000  # rows of a ticker and a time, about 20 MB


# ----- tickers --------------------------------------------------------------------------------
def watchlist_entries(watchlist: DataFrame, stocks: DataFrame) -> DataFrame:
    """One row per distinct ticker text with its first position, entry count,
    whether stocks holds it, and its 1-based load rank."""
    entries = watchlist.groupBy("ticker").agg(
        F.min("ticker_ord").alias("ticker_ord"), F.count(F.lit(1)).alias("n_entries")
    )
    known = stocks.select("ticker").distinct().withColumn("registered", F.lit(True))
    flagged = entries.join(known, "ticker", "left").withColumn(
        "registered", F.coalesce(F.col("registered"), F.lit(False))
    )
    return with_rank(flagged, ["ticker_ord"], "load_rank")


def load_order(watchlist: DataFrame) -> DataFrame:
    """Each watched ticker text with its lowest ticker_ord."""
    return watchlist.groupBy("ticker").agg(F.min("ticker_ord").alias("ticker_ord"))


def new_tickers(watchlist: DataFrame, stocks: DataFrame, max_stock_id: int) -> DataFrame:
    """Watched ticker texts that stocks lacks, with new ids above ``max_stock_id`` in load order."""
    missing = load_order(watchlist).join(stocks.select("ticker"), "ticker", "left_anti")
    return assign_ids(missing, ["ticker_ord", "ticker"], max_stock_id, "stock_id").select("stock_id", "ticker")


def resolve_stock_id(stocks: DataFrame, *feed_frames: DataFrame) -> DataFrame:
    """Every distinct feed symbol with the id of the stocks ticker equal to it, or null."""
    symbols = reduce(DataFrame.unionByName, [f.select("symbol").distinct() for f in feed_frames]).distinct()
    return symbols.join(
        stocks.select(F.col("ticker").alias("symbol"), "stock_id"), "symbol", "left"
    )


def unregistered_symbols(stocks: DataFrame, watchlist: DataFrame, named_feeds: dict[str, DataFrame]) -> DataFrame:
    """Watchlist tickers and feed symbols that equal no stocks ticker, with where they appear."""
    sightings = [watchlist.select(F.col("ticker").alias("symbol")).distinct().select(
        "symbol", F.lit(True).alias("on_watchlist"), F.lit(None).cast("string").alias("feed")
    )]
    for name, frame in named_feeds.items():
        sightings.append(
            frame.select("symbol").where(F.col("symbol").isNotNull()).distinct().select(
                "symbol", F.lit(False).alias("on_watchlist"), F.lit(name).alias("feed")
            )
        )
    seen = reduce(DataFrame.unionByName, sightings)
    return (
        seen.join(stocks.select(F.col("ticker").alias("symbol")), "symbol", "left_anti")
        .groupBy("symbol")
        .agg(F.max("on_watchlist").alias("on_watchlist"), F.count_distinct("feed").cast("int").alias("n_feeds"))
    )


# ----- prices ---------------------------------------------------------------------------------
def lookback_bounds(as_of: dt.date | Column, months: int = LOOKBACK_MONTHS) -> tuple[Column, Column]:
    day = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    return months_back_key(day, months), _key(day)


def price_lookback(bars: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bars whose ``day`` lies in [as_of - 6 months, as_of], both inclusive."""
    low, high = lookback_bounds(as_of)
    return bars.where(F.col("day").between(low, high))


def stored_days(stock_prices: DataFrame) -> DataFrame:
    return stock_prices.select("stock_id", F.col("date").alias("day")).distinct()


def new_price_bars(bars: DataFrame, stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Bars whose ticker has no stored bar on that day (unregistered symbols keep all bars)."""
    with_id = bars.join(stocks.select(F.col("ticker").alias("symbol"), "stock_id"), "symbol", "left")
    return with_id.join(stored_days(stock_prices), ["stock_id", "day"], "left_anti")


def first_n(df: DataFrame, group: list[str], order: list[str | Column], n: int | None, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (all rows when ``n`` is None, none when 0).

    ``row_number() <= n`` is planned as a window group limit, which trims each
    group inside every input partition before the shuffle, so hot groups stay cheap.
    """
    if n is not None and n <= 0:
        return df.withColumn(rank, F.lit(0)).limit(0)
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked if n is None else ranked.where(F.col(rank) <= n)


# ----- news -----------------------------------------------------------------------------------
def new_articles(articles: DataFrame, news: DataFrame) -> DataFrame:
    """Articles whose url equals no stored url (a null url equals nothing)."""
    return articles.join(news.select("url").where(F.col("url").isNotNull()).distinct(), "url", "left_anti")


def first_per_url(df: DataFrame, partition: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per non-null url within ``partition``; null urls all stay.

    An article without a url is a group of its own, told apart by its place in the feed. So every
    group keeps one row, which trims frequent urls inside each input partition before the shuffle.
    """
    own_place = F.when(F.col("url").isNull(), F.struct("ticker", *order))
    w = Window.partitionBy(*partition, "url", own_place).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def claim_items(
    candidates: DataFrame,
    holder: list[str],
    priority: list[str],
    order: list[str],
    cap: int | None,
    item: str = "url",
) -> DataFrame:
    """Give each holder its first ``cap`` candidates whose item no earlier holder takes.

    Equals the serial rule: holders in ``priority`` order each walk their
    candidates in ``order`` and take one unless its item is already taken, stopping
    after ``cap`` takes. Null items use up the cap and never conflict. Candidates
    must already hold each non-null item at most once per holder.

    Computed as deferred acceptance with a common priority: in each round every
    holder holds its first ``cap`` remaining candidates, every held item goes to its
    earliest holder, and later holders' candidates for that item are dropped
    (an item held by an earlier holder stays with it or someone earlier). Rounds
    repeat until no item has two holders; each round is checkpointed. Returns the
    taken candidates with ``rank`` (1-based within holder).
    """
    key = F.struct(*[F.col(c) for c in priority + holder])
    if cap is not None and cap <= 0:
        return candidates.withColumn("rank", F.lit(0)).limit(0)
    if cap is None:
        winners = candidates.where(F.col(item).isNotNull()).groupBy(item).agg(F.min(key).alias("_winner"))
        kept = candidates.join(winners, item, "left").where(F.col("_winner").isNull() | (key == F.col("_winner")))
        return first_n(kept.drop("_winner"), holder, order, None)
    checkpoint_root(candidates.sparkSession)
    remaining = candidates.checkpoint()
    while True:
        held = first_n(remaining, holder, order, cap)
        claims = held.where(F.col(item).isNotNull()).groupBy(item).agg(
            F.min(key).alias("_winner"), F.count(F.lit(1)).alias("_holders")
        )
        if claims.where(F.col("_holders") > 1).isEmpty():
            return held
        remaining = (
            remaining.join(claims.select(item, "_winner"), item, "left")
            .where(F.col("_winner").isNull() | (key <= F.col("_winner")))
            .drop("_winner")
            .checkpoint()
        )


def claim_articles(candidates: DataFrame, cap: int | None) -> DataFrame:
    """Each watched ticker's first ``cap`` unclaimed articles, earlier ticker_ord choosing first.

    ``candidates``: ticker, ticker_ord, page, pos, url, ... (new, unrejected articles).
    """
    unique = first_per_url(candidates, ["ticker"], ["page", "pos"])
    return claim_items(unique, ["ticker"], ["ticker_ord"], ["page", "pos"], cap)


def link_sentiments(
    claimed: DataFrame,
    stocks: DataFrame,
    max_news_id: int,
    max_sentiment_id: int,
    order: list[str] | None = None,
) -> DataFrame:
    """Paired news and sentiments rows for claimed articles; both ids follow ``order``
    (default: watchlist position, then claim rank). Rows are never paired by url."""
    with_ids = assign_ids(claimed, order or ["ticker_ord", "rank"], 0, "_seq")
    return with_ids.join(stocks.select("ticker", "stock_id"), "ticker", "left").select(
        (F.lit(max_news_id).cast("bigint") + F.col("_seq")).alias("news_id"),
        (F.lit(max_sentiment_id).cast("bigint") + F.col("_seq")).alias("sentiment_id"),
        "ticker",
        "stock_id",
        "url",
        "title",
        "sentiment",
        *[c for c in claimed.columns if c in ("ticker_ord", "rank", "fetched_at", "page", "pos")],
    )


# ----- record feeds ---------------------------------------------------------------------------
def first_n_per_ticker(valid_dividend_rows: DataFrame, valid_insider_rows: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` valid records per feed, symbol and response, counted after drops."""
    both = valid_dividend_rows.select(F.lit("dividends").alias("feed"), "symbol", "fetched_at", "pos").unionByName(
        valid_insider_rows.select(F.lit("insider").alias("feed"), "symbol", "fetched_at", "pos")
    )
    return first_n(both, ["feed", "symbol", "fetched_at"], ["pos"], n).select(
        "feed", "symbol", "fetched_at", "pos", F.col("rank").cast("int").alias("rank")
    )


def batch_responses(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The responses one loading run reads: watched symbols, each at its latest fetch.

    The latest fetches are found first, from two columns of the feed, and written as a summary of one small row
    per symbol. Its range of times reaches the feed's scan, which skips files of older fetches, and the summary is
    sent to the scan's tasks, so the feed itself is not shuffled. Only a summary of too many symbols is joined by a shuffle.
    """
    checkpoint_root(feed.sparkSession)
    latest = feeds.watched(feed, watchlist).groupBy("symbol").agg(F.max("fetched_at").alias("fetched_at")).checkpoint()
    time = F.unix_micros("fetched_at")
    symbols, first, last = latest.agg(F.count(F.lit(1)), F.min(time), F.max(time)).first()
    recent = feed.where(F.col("fetched_at").between(*(F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))))
    return recent.join(F.broadcast(latest) if symbols <= BROADCAST_SYMBOLS else latest, ["symbol", "fetched_at"], "left_semi")
