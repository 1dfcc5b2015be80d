"""Corrections of the stored tables, which loading runs only ever append to."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.sources import feeds


def refreshed_bars(stocks: DataFrame, price_feed: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Stored bars that the newest landed bar of their ticker and day changes, with the new values.

    A null or NaN never replaces a stored value. Bars of one day all take the same landed bar.
    """
    values = feeds.PRICE_COLUMNS
    landed = feeds.read_price_feed(price_feed).groupBy(F.col("symbol").alias("ticker"), F.col("day").alias("date")).agg(
        F.max(F.struct("fetched_at", "ts", *values)).alias("new")
    )
    stored = stock_prices.join(stocks.select("stock_id", "ticker"), "stock_id")
    changed = reduce(lambda a, b: a | b, [~F.col(v).eqNullSafe(F.coalesce(f"new.{v}", v)) for v in values])
    return stored.join(landed, ["ticker", "date"]).where(changed).select(
        "price_id", "ticker", "date", F.col("close").alias("old_close"), *[F.coalesce(f"new.{v}", v).alias(v) for v in values]
    )


def with_refreshed(stock_prices: DataFrame, refreshed: DataFrame) -> DataFrame:
    """All stored bars, with the values of the refreshed ones replaced."""
    values = feeds.PRICE_COLUMNS
    new = refreshed.select("price_id", F.struct(*values).alias("new"))
    return stock_prices.join(new, "price_id", "left").select(*[
        F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in values else c
        for c in stock_prices.columns
    ])


def _repeats(rows: DataFrame, key: str, same: list[str]) -> DataFrame:
    """Ids of the rows after the first among those equal in ``same`` (nulls being equal).

    The first id of each group is found by an aggregation that combines before the shuffle,
    so a frequent value never lies in one task as a whole.
    """
    first = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in same]).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same])
    return rows.join(first.where("_last > _first"), equal).where(F.col(key) > F.col("_first")).select(key)


def rows_to_remove(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows that repeated loads or broken links left: ``table_name``, ``row_id``, ``reason``.

    ``orphan``: the stock, or the article of a sentiment, does not exist. ``repeat``: an earlier
    row has the same ticker and day (prices), the same values (dividends, insider trades) or the
    same url (news); the sentiments of a repeated article go with it.
    """
    stock_ids = tables["stocks"].select("stock_id").distinct()
    found = []

    def add(name: str, ids: DataFrame, reason: str) -> None:
        found.append(ids.select(
            F.lit(name).alias("table_name"), F.col(schemas.KEY_COLUMN[name]).cast("bigint").alias("row_id"), F.lit(reason).alias("reason")
        ))

    for name in ("stock_prices", "dividends", "insider_transactions"):
        rows, key = tables[name], schemas.KEY_COLUMN[name]
        add(name, rows.join(stock_ids, "stock_id", "left_anti"), "orphan")
        linked = rows.join(stock_ids, "stock_id", "left_semi")
        if name == "stock_prices":
            add(name, _repeats(linked.where("date is not null"), key, ["stock_id", "date"]), "repeat")
        else:
            add(name, _repeats(linked, key, [c for c in rows.columns if c != key]), "repeat")
    news, sentiments = tables["news"], tables["sentiments"]
    repeated_news = _repeats(news.where("url is not null"), "news_id", ["url"])
    add("news", repeated_news, "repeat")
    linked = sentiments.join(stock_ids, "stock_id", "left_semi").join(news.select("news_id").distinct(), "news_id", "left_semi")
    add("sentiments", sentiments.join(linked.select("sentiment_id"), "sentiment_id", "left_anti"), "orphan")
    add("sentiments", linked.join(repeated_news, "news_id", "left_semi"), "repeat")
    return reduce(DataFrame.unionByName, found)


def without_rows(rows: DataFrame, name: str, removed: DataFrame) -> DataFrame:
    """The rows of a stored table that stay."""
    key = schemas.KEY_COLUMN[name]
    return rows.join(removed.where(F.col("table_name") == name).select(F.col("row_id").alias(key)), key, "left_anti").select(*rows.columns)


_BLANKS = " \t\r\n"
# Every table whose rows belong to a stock.
FACTS = [name for name, schema in schemas.STORED.items() if name != "stocks" and "stock_id" in schema.names]


def merged_stocks(stocks: DataFrame) -> DataFrame:
    """Every stocks row with the row it is merged into and its corrected ticker.

    Tickers are one company if they differ only in the case of a-z or in blanks and line breaks
    at their ends; the lowest stock_id stays.
    """
    trimmed = F.btrim(F.col("ticker"), F.lit(_BLANKS))
    rows = stocks.select("stock_id", "ticker", F.translate(trimmed, ascii_lowercase, ascii_uppercase).alias("new_ticker"))
    kept = rows.groupBy("new_ticker").agg(F.min("stock_id").alias("kept_stock_id"))
    return rows.join(kept, "new_ticker").select("stock_id", "ticker", "kept_stock_id", "new_ticker")


def merge_changes(merged: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """The stocks rows that ``merged_stocks`` changes, with ``n_moved``, the facts that change their stock with them."""
    counts = [rows.groupBy("stock_id").agg(F.count(F.lit(1)).alias("n")) for rows in facts.values()]
    moved = reduce(DataFrame.unionByName, counts).groupBy("stock_id").agg(F.sum("n").alias("n"))
    changed = merged.where("stock_id <> kept_stock_id or ticker <> new_ticker")
    n_moved = F.when(F.col("stock_id") != F.col("kept_stock_id"), F.coalesce("n", F.lit(0))).otherwise(0)
    return changed.join(moved, "stock_id", "left").select(*merged.columns, n_moved.cast("bigint").alias("n_moved"))


def with_merged_stocks(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """All facts, those of merged stocks under the one that stays."""
    moves = changes.where("stock_id <> kept_stock_id").select("stock_id", "kept_stock_id")
    return facts.join(moves, "stock_id", "left").withColumn("stock_id", F.coalesce("kept_stock_id", "stock_id")).select(*facts.columns)
