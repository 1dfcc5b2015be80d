"""The stored tables as everything that ever landed gives them: no caps, no gaps, each fact once.

Loading runs only append, take a few rows per response and never revise. These steps start
from the feeds alone. Symbols must equal a watchlist ticker exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions import value_of
from tickerlake.operators import validation
from tickerlake.operators.ids import assign_ids
from tickerlake.sources import feeds


def _numbered(rows: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Rows in the columns of a stored table, with keys from 1 in ``order``."""
    return assign_ids(rows, order, 0, schemas.KEY_COLUMN[name]).select(*schemas.STORED[name].names)


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """``ticker`` and its first position ``ord``, once per ticker."""
    return watchlist.groupBy("ticker").agg(F.min("ticker_ord").alias("ord"))


def stocks(watchlist: DataFrame) -> DataFrame:
    return _numbered(watched_tickers(watchlist), "stocks", ["ord", "ticker"])


def stock_prices(new_stocks: DataFrame, price_feed: DataFrame) -> DataFrame:
    """One bar per ticker and day, each price being the newest landed one that is a number."""
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("fetched_at", "ts", c)))[c].alias(c)
    days = _of(new_stocks, feeds.read_price_feed(price_feed)).groupBy("stock_id", F.col("day").alias("date")).agg(
        *[newest(c) for c in feeds.PRICE_COLUMNS]
    )
    return _numbered(days, "stock_prices", ["stock_id", "date"])


def _of(new_stocks: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed rows of the new stocks, with ``stock_id``."""
    return landed.join(new_stocks.select("stock_id", F.col("ticker").alias("symbol")), "symbol")


def _latest(records: DataFrame, date: str) -> DataFrame:
    """A stock's records of one date come from the latest response that has any."""
    latest = F.rank().over(Window.partitionBy("stock_id", date).orderBy(F.desc("fetched_at")))
    return records.withColumn("_age", latest).where("_age = 1").drop("_age")


def dividends(new_stocks: DataFrame, dividend_feed: DataFrame) -> DataFrame:
    records = _latest(_of(new_stocks, validation.valid_dividends(dividend_feed)), "date")
    return _numbered(records, "dividends", ["stock_id", "date", "pos", "dividend"])


def insider_transactions(new_stocks: DataFrame, insider_feed: DataFrame) -> DataFrame:
    records = _latest(_of(new_stocks, validation.valid_insider(insider_feed)), "filing_date")
    values = [c for c in schemas.STORED["insider_transactions"].names if c not in ("transaction_id", "stock_id", "filing_date")]
    return _numbered(records, "insider_transactions", ["stock_id", "filing_date", "pos", *values])


def scored_news(new_stocks: DataFrame, watchlist: DataFrame, news_feed: DataFrame) -> DataFrame:
    """Each article once, as its first delivery with a valid score gave it, with its new ids.

    Deliveries with one uuid are one article; one without a uuid is an article of its own.
    """
    places = new_stocks.join(watched_tickers(watchlist), "ticker").select("stock_id", F.col("ticker").alias("symbol"), "ord")
    delivered = validation.scored_articles(feeds.news_articles(news_feed)).where(~F.col("rejected")).join(places, "symbol")
    uuid, delivery = value_of(F.col("art"), "uuid"), ["fetched_at", "ord", "page", "pos"]
    first = delivered.groupBy(uuid.alias("uuid"), F.when(uuid.isNull(), F.struct(*delivery)).alias("delivery")).agg(
        F.min(F.struct(*delivery, "stock_id", "url", "title", "sentiment")).alias("first")
    )
    # Several articles can share their page and position only if these differ in time or ticker, so the order is total.
    return assign_ids(first.select("first.*"), delivery, 0, "news_id").withColumn("sentiment_id", F.col("news_id"))
