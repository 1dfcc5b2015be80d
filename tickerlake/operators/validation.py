"""The loaders' record checks: which records are skipped or rejected, and why.

Reasons, in precedence order: missing_date and missing_amount (skips), then
bad_date, bad_amount, bad_integer and null_score (rejects).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import present, value_of
from tickerlake.functions.sentiment import article_sentiment as sentiment_of
from tickerlake.functions.sentiment import score_is_bad
from tickerlake.schemas import JSON_FEEDS
from tickerlake.sources import feeds

REJECT_COLUMNS = ["feed", "symbol", "fetched_at", "page", "pos", "reason", "record"]


def _missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def dividend_reason(rec: Column) -> Column:
    """Why a dividend record is dropped, or null when it is kept (zero amounts are kept)."""
    date_text, amount = value_of(rec, "date"), value_of(rec, "dividend")
    fields = feeds.dividend_values(rec)
    return (
        F.when(_missing(date_text), F.lit("missing_date"))
        .when(amount.isNull(), F.lit("missing_amount"))
        .when(fields["date_key"].isNull(), F.lit("bad_date"))
        .when(fields["cents"].isNull(), F.lit("bad_amount"))
    )


def insider_reason(rec: Column) -> Column:
    """Why an insider record is dropped, or null when it is kept."""
    filing, trade = value_of(rec, "filingDate"), value_of(rec, "transactionDate")
    f = feeds.insider_values(rec)
    not_integer = reduce(
        lambda a, b: a | b,
        [present(rec, k) & value_of(rec, k).isNotNull() & f[k].isNull() for k in ("share", "change")],
    )
    return (
        F.when(_missing(filing) | _missing(trade), F.lit("missing_date"))
        .when(f["filing_date"].isNull() | f["transaction_date"].isNull(), F.lit("bad_date"))
        .when(f["price_cents"].isNull(), F.lit("bad_amount"))
        .when(not_integer, F.lit("bad_integer"))
    )


def dividend_records(dividend_feed: DataFrame) -> DataFrame:
    """Every dividend record with its converted fields and drop reason; copies are still in."""
    recs = feeds.json_records(dividend_feed, "historical")
    rec = F.col("rec")
    return recs.select(
        "symbol", "fetched_at", "page", "pos", "rec", *feeds.dividend_fields(rec), dividend_reason(rec).alias("reason")
    )


def insider_records(insider_feed: DataFrame) -> DataFrame:
    """Every insider record with its converted fields and drop reason; copies are still in."""
    recs = feeds.json_records(insider_feed, "data")
    rec = F.col("rec")
    return recs.select(
        "symbol", "fetched_at", "page", "pos", "rec", *feeds.insider_fields(rec), insider_reason(rec).alias("reason")
    )


def valid_dividends(dividend_feed: DataFrame) -> DataFrame:
    valid = dividend_records(dividend_feed).where(F.col("reason").isNull()).select(
        "symbol", "fetched_at", "page", "pos", F.col("date_key").alias("date"), F.col("cents").alias("dividend")
    )
    return feeds.without_copies(valid).drop("page")


def valid_insider(insider_feed: DataFrame) -> DataFrame:
    valid = insider_records(insider_feed).where(F.col("reason").isNull()).select(
        "symbol",
        "fetched_at",
        "page",
        "pos",
        "filing_date",
        "transaction_date",
        F.col("price_cents").alias("transaction_price"),
        "share",
        "change",
    )
    return feeds.without_copies(valid).drop("page")


def scored_articles(articles: DataFrame) -> DataFrame:
    """Add ``sentiment`` and ``rejected`` to articles that carry parsed ``entities``.

    An article is rejected for a bad score, or if it is no JSON object at all.
    """
    no_object = F.map_contains_key("art", F.lit(""))
    return articles.withColumn("rejected", score_is_bad(F.col("entities")) | no_object).withColumn(
        "sentiment", sentiment_of(F.col("entities"))
    )


def article_sentiment(news_feed: DataFrame) -> DataFrame:
    return scored_articles(feeds.news_articles(news_feed)).select(
        "symbol", "fetched_at", "page", "pos", "sentiment", "rejected"
    )


def feed_rejects(dividend_feed: DataFrame, insider_feed: DataFrame, news_pages: DataFrame) -> DataFrame:
    """Quarantine rows for every record the loaders skip or reject, across the three JSON feeds."""
    dividends = dividend_records(dividend_feed).where(F.col("reason").isNotNull())
    insider = insider_records(insider_feed).where(F.col("reason").isNotNull())
    news = scored_articles(feeds.page_articles(news_pages)).where("rejected").withColumn(
        "reason", F.lit("null_score")
    ).withColumnRenamed("art", "rec")

    def shaped(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"), "symbol", "fetched_at", "page", "pos", "reason", F.to_json("rec").alias("record")
        )

    records = feeds.without_copies(shaped(dividends, "dividends").unionByName(shaped(insider, "insider")))
    return records.unionByName(shaped(news, "news"))


def failed_payloads(dividend_feed: DataFrame, insider_feed: DataFrame, news_feed: DataFrame) -> DataFrame:
    """Landed responses that cannot be used, with the reason (status, no_body, unparseable)."""
    frames = {"dividends": dividend_feed, "insider": insider_feed, "news": news_feed}
    assert set(frames) == set(JSON_FEEDS)
    parts = [
        feeds.response_status(feeds.distinct_responses(df))
        .where(F.col("failure").isNotNull())
        .select(F.lit(name).alias("feed"), "symbol", "fetched_at", "page", "status", F.col("failure").alias("reason"))
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)
