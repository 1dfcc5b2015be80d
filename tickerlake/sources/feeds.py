"""Distributed readers of the landed provider feeds.

Each reader turns landed responses (one row per response page) into one row per
record, carrying the feed order ``(page, pos)`` as data, never relying on file
or partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import (
    bar_date_key,
    date_key,
    failure_reason,
    nan_to_null,
    present,
    records_of,
    records_of_one,
    to_cents,
    to_integer,
    value_of,
)

PRICE_COLUMNS = ["open", "close", "high", "low"]


# ----- response selection ---------------------------------------------------------------------
def distinct_bars(price_feed: DataFrame) -> DataFrame:
    """Landed bars with copies removed (rows equal in symbol, fetched_at, ts are copies)."""
    return price_feed.dropDuplicates(["symbol", "fetched_at", "ts"])


def distinct_responses(feed: DataFrame) -> DataFrame:
    """Landed JSON responses with copies removed (equal in symbol, fetched_at, page)."""
    return feed.dropDuplicates(["symbol", "fetched_at", "page"])


def watched(feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose symbol equals a watchlist ticker exactly."""
    tickers = watchlist.select(F.col("ticker").alias("symbol")).distinct()
    return feed.join(tickers, "symbol", "left_semi")


def response_status(feed: DataFrame) -> DataFrame:
    """Responses with ``failure`` (status, no_body, unparseable, or null when usable)."""
    return feed.withColumn("failure", failure_reason(F.col("status"), F.col("body")))


# ----- prices --------------------------------------------------------------------------------
def project_price_bars(price_feed: DataFrame) -> DataFrame:
    """Keep the bar fields the loaders use, with the bar's local day; NaN prices become null."""
    return price_feed.select(
        "symbol",
        "ts",
        bar_date_key(F.col("ts")).alias("day"),
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "fetched_at",
    )


def read_price_feed(price_feed: DataFrame) -> DataFrame:
    """Landed bars with their local trading day; NaN prices become null; volume dropped."""
    return project_price_bars(price_feed)


def scope_news(news_feed: DataFrame) -> DataFrame:
    """Only responses to English requests count."""
    return news_feed.where(F.col("language") == "en")


# ----- JSON record feeds -----------------------------------------------------------------------
def json_records(feed: DataFrame, array_key: str) -> DataFrame:
    """One row per record of every usable response: symbol, fetched_at, page, pos, rec (a map).

    Responses that landed twice give their records twice; ``without_copies`` takes these out once the fields are read,
    so that no body is shuffled.
    """
    return feed.where(F.coalesce(F.col("status") < 400, F.lit(True))).select(
        "symbol", "fetched_at", "page", F.posexplode(records_of_one(F.col("body"), array_key)).alias("pos", "rec")
    )


def without_copies(records: DataFrame) -> DataFrame:
    """Records, identified by symbol, fetched_at, page and pos, without those of responses that landed again."""
    return records.distinct()


def dividend_values(rec: Column) -> dict[str, Column]:
    """Converted fields of a dividend record, by output name."""
    date_text = value_of(rec, "date")
    raw = value_of(rec, "dividend")
    return {
        "date_text": date_text,
        "date_key": date_key(date_text),
        "dividend_raw": raw,
        "cents": to_cents(raw),
    }


def dividend_fields(rec: Column) -> list[Column]:
    return [c.alias(name) for name, c in dividend_values(rec).items()]


def read_dividend_feed(dividend_feed: DataFrame) -> DataFrame:
    """One row per ``historical`` record with its order, date key and cents."""
    recs = json_records(dividend_feed, "historical")
    return without_copies(recs.select("symbol", "fetched_at", "page", "pos", *dividend_fields(F.col("rec")))).drop("page")


def _defaulted(rec: Column, key: str, convert) -> Column:
    """The converted value when the key is present (null stays null), else 0."""
    return F.when(present(rec, key), convert(value_of(rec, key))).otherwise(F.lit(0).cast("bigint"))


def insider_values(rec: Column) -> dict[str, Column]:
    """Converted fields of an insider record, by output name."""
    return {
        "filing_date": date_key(value_of(rec, "filingDate")),
        "transaction_date": date_key(value_of(rec, "transactionDate")),
        "price_cents": _defaulted(rec, "transactionPrice", to_cents),
        "share": _defaulted(rec, "share", to_integer),
        "change": _defaulted(rec, "change", to_integer),
        "price_given": present(rec, "transactionPrice"),
        "share_given": present(rec, "share"),
        "change_given": present(rec, "change"),
    }


def insider_fields(rec: Column) -> list[Column]:
    return [c.alias(name) for name, c in insider_values(rec).items()]


def read_insider_feed(insider_feed: DataFrame) -> DataFrame:
    """One row per ``data`` trade record; absent fields default to 0, explicit nulls stay null."""
    recs = json_records(insider_feed, "data")
    return without_copies(recs.select("symbol", "fetched_at", "page", "pos", *insider_fields(F.col("rec")))).drop("page")


# ----- news ----------------------------------------------------------------------------------
def news_pages(news_feed: DataFrame, read_before: DataFrame | None = None) -> DataFrame:
    """The pages of each English fetch, flagged ``read`` for 1, 2, ... up to the first
    missing, failed or article-less page, and ``stop`` for the present page that ends it.

    Rows are clustered once by fetch; the copy removal and the running page check
    both reuse that partitioning. A fetch holds few pages, so groups stay small.
    ``read_before(symbol, fetched_at, n_read)`` counts the pages of a fetch that were
    read earlier and are not in the feed given here.
    """
    english = scope_news(news_feed).repartition("symbol", "fetched_at")
    pages = distinct_responses(english).select(
        "symbol",
        "fetched_at",
        "page",
        "status",
        failure_reason(F.col("status"), F.col("body")).alias("failure"),
        records_of(F.col("body"), "data").alias("articles"),
    )
    if read_before is None:
        pages = pages.withColumn("n_read", F.lit(0))
    else:
        pages = pages.join(read_before, ["symbol", "fetched_at"], "left").fillna(0, ["n_read"])
    usable = F.col("failure").isNull() & (F.coalesce(F.size("articles"), F.lit(0)) > 0)
    before = Window.partitionBy("symbol", "fetched_at").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    # Every earlier page 1 .. page-1 is present and usable.
    earlier = F.coalesce(F.sum(F.col("usable").cast("int")).over(before), F.lit(0)) + F.col("n_read")
    reached = earlier == F.col("page") - 1
    return (
        pages.withColumn("usable", usable)
        .withColumn("reached", reached)
        .withColumn("read", F.col("usable") & F.col("reached"))
        .withColumn("stop", ~F.col("usable") & F.col("reached"))
        .drop("reached", "n_read")
    )


ENTITY_ARRAY = "array<map<string,string>>"


def article_fields(art: Column) -> list[Column]:
    entities = F.from_json(value_of(art, "entities"), ENTITY_ARRAY)
    return [
        F.when(present(art, "url"), value_of(art, "url")).otherwise(F.lit("No URL")).alias("url"),
        F.when(present(art, "title"), value_of(art, "title")).otherwise(F.lit("No Title")).alias("title"),
        F.when(entities.isNull(), F.lit(0)).otherwise(F.size(entities)).alias("n_entities"),
        entities.alias("entities"),
    ]


def news_articles(news_feed: DataFrame) -> DataFrame:
    """Articles of the read pages with defaults applied, keeping the parsed entities and the raw map."""
    return page_articles(news_pages(news_feed))


def page_articles(pages: DataFrame) -> DataFrame:
    """Articles of the pages flagged ``read``."""
    exploded = pages.where("read").select(
        "symbol", "fetched_at", "page", F.posexplode("articles").alias("pos", "art")
    )
    return exploded.select("symbol", "fetched_at", "page", "pos", *article_fields(F.col("art")), "art")


def read_news_feed(news_feed: DataFrame) -> DataFrame:
    return news_articles(news_feed).select(
        "symbol", "fetched_at", "page", "pos", "url", "title", "n_entities"
    )
