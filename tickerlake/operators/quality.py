"""Integrity and data-quality checks over stored tables and landed feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import failure_reason, records_of
from tickerlake.operators import loading
from tickerlake.operators.ids import with_rank
from tickerlake.sources import feeds


def orphan_facts(
    stocks: DataFrame,
    stock_prices: DataFrame,
    dividends: DataFrame,
    insider_transactions: DataFrame,
    news: DataFrame,
    sentiments: DataFrame,
) -> DataFrame:
    """Fact rows whose stock_id (or, for sentiments, news_id) is null or matches no parent row."""
    ids = stocks.select("stock_id").distinct()
    checks = [
        ("stock_prices", stock_prices, "price_id"),
        ("dividends", dividends, "dividend_id"),
        ("insider_transactions", insider_transactions, "transaction_id"),
        ("sentiments", sentiments, "sentiment_id"),
    ]
    parts = [
        fact.join(ids, "stock_id", "left_anti").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.lit("stock").alias("missing"),
            F.col("stock_id").alias("ref_id"),
        )
        for name, fact, key in checks
    ]
    parts.append(
        sentiments.join(news.select("news_id").distinct(), "news_id", "left_anti").select(
            F.lit("sentiments").alias("table_name"), F.col("sentiment_id").alias("row_id"),
            F.lit("news").alias("missing"), F.col("news_id").alias("ref_id"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def duplicate_price_days(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Stored ticker-days with two or more bars, and how many distinct closes they hold."""
    groups = (
        stock_prices.where(F.col("date").isNotNull())
        .groupBy("stock_id", "date")
        .agg(F.count(F.lit(1)).alias("n_bars"), F.count_distinct("close").alias("n_closes"))
        .where(F.col("n_bars") >= 2)
    )
    return groups.join(stocks.select("stock_id", "ticker"), "stock_id", "left").select(
        "stock_id", "ticker", "date", "n_bars", "n_closes"
    )


def repeated_dividend_rows(stocks: DataFrame, dividends: DataFrame) -> DataFrame:
    """Stored dividends appended more than once, with the cents they add to totals."""
    groups = (
        dividends.where(F.col("stock_id").isNotNull() & F.col("date").isNotNull() & F.col("dividend").isNotNull())
        .groupBy("stock_id", "date", "dividend")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    return groups.join(stocks.select("stock_id", "ticker"), "stock_id", "left").select(
        "stock_id", "ticker", "date", "dividend", "copies",
        ((F.col("copies") - 1) * F.col("dividend")).alias("excess_cents"),
    )


def revised_bars(price_feed: DataFrame) -> DataFrame:
    """Ticker-days whose midnight closes differ between landed responses.

    One partial aggregate per (symbol, day, fetched_at) first, then per (symbol, day):
    a hot symbol spreads over its days.
    """
    bars = feeds.read_price_feed(price_feed).where(
        F.col("close").isNotNull() & (F.col("ts").cast("date").cast("timestamp_ntz") == F.col("ts"))
    )
    per_response = bars.groupBy("symbol", "day", "fetched_at").agg(
        F.min("close").alias("lo"), F.max("close").alias("hi")
    )
    per_day = per_response.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.min("lo").alias("min_close"),
        F.max("hi").alias("max_close"),
        F.min(F.struct("fetched_at", "lo")).alias("first"),
        F.max(F.struct("fetched_at", F.col("lo"))).alias("last"),
    )
    return per_day.where(F.col("min_close") != F.col("max_close")).select(
        "symbol", "day", "n_responses", "min_close", "max_close",
        F.col("first.lo").alias("first_close"), F.col("last.lo").alias("last_close"),
    )


def shared_article_urls(news_feed: DataFrame) -> DataFrame:
    """Non-null article urls delivered under two or more symbols."""
    articles = feeds.read_news_feed(news_feed).where(F.col("url").isNotNull())
    per_symbol = articles.groupBy("url", "symbol").agg(F.count(F.lit(1)).alias("n"))
    per_url = per_symbol.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("n_symbols"),
        F.array_sort(F.collect_list("symbol")).alias("symbols"),
        F.sum("n").alias("n_rows"),
    )
    return per_url.where(F.col("n_symbols") >= 2)


def latest_fetch_status(watchlist: DataFrame, named_feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per distinct watchlist ticker and JSON feed: last fetch time, whether its first page
    failed, and how many records that page holds."""
    tickers = watchlist.select("ticker").distinct()
    first = F.col("page") == 1
    parts = []
    for name, (feed, array_key) in named_feeds.items():
        usable = failure_reason(F.col("status"), F.col("body")).isNull()
        # Bodies are read where they are scanned; what is grouped is small.
        status = loading.batch_responses(feed, watchlist).select(
            F.col("symbol").alias("ticker"), "fetched_at",
            F.when(first, ~usable).alias("failed"),
            F.when(first & usable, F.size(records_of(F.col("body"), array_key))).alias("n_records"),
        ).groupBy("ticker").agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.coalesce(F.max("failed"), F.lit(True)).alias("failed"),
            F.greatest(F.max("n_records"), F.lit(0)).alias("n_records"),
        )
        parts.append(tickers.join(status, "ticker", "left").select(
            "ticker", F.lit(name).alias("feed"), "last_fetched_at", "failed", "n_records"
        ))
    return reduce(DataFrame.unionByName, parts)


def stale_tickers(watchlist: DataFrame, stocks: DataFrame, stock_prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Watched tickers whose latest stored bar is ``min_days`` or more trading days behind, or
    that have no dated bar at all (``last_date`` and ``days_behind`` null).

    Trading days are the distinct dates of all stored bars, a calendar-sized set ranked once;
    each ticker's latest date is a partial aggregate per stock.
    """
    dated = stock_prices.where(F.col("date").isNotNull()).join(stocks.select("stock_id", "ticker"), "stock_id")
    calendar = with_rank(dated.select("date").distinct(), ["date"], "position")
    total = calendar.agg(F.max("position")).first()[0] or 0  # number of trading days, one scalar
    latest = dated.groupBy("stock_id", "ticker").agg(F.max("date").alias("d")).groupBy("ticker").agg(
        F.max("d").alias("last_date")
    )
    behind = latest.join(calendar.withColumnRenamed("date", "last_date"), "last_date").select(
        "ticker", "last_date", (F.lit(total) - F.col("position")).alias("days_behind")
    )
    watched = watchlist.select("ticker").distinct()
    return (
        watched.join(behind, "ticker", "left")
        .where(F.col("last_date").isNull() | (F.col("days_behind") >= min_days))
        .select("ticker", F.col("last_date").cast("int"), F.col("days_behind").cast("bigint"))
    )
