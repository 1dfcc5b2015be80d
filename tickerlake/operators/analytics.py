"""Per-ticker analytics over the stored tables.

Facts are aggregated per ``stock_id`` first and only the per-stock results are
joined to the ``stocks`` dimension, so the join handles one row per stock
rather than every fact row; a second tiny aggregation per ticker keeps the
result right even if a ticker text appeared under two ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import cents_to_dollars, round_half_up

_LAST_DAY = 2**31 - 1  # sorts missing dates after every real one
_BLOCK_BARS = 4096


def with_ticker(fact: DataFrame, stocks: DataFrame) -> DataFrame:
    """Label fact rows with their ticker; facts without a stocks row are dropped."""
    return fact.join(stocks.select("stock_id", "ticker"), "stock_id", "inner")


# ----- aggregates -----------------------------------------------------------------------------
def close_stats(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Mean close (2 places) and exact lowest and highest close per ticker with stored bars."""
    per_stock = stock_prices.groupBy("stock_id").agg(
        F.sum("close").alias("s"),
        F.count("close").alias("n"),
        F.min("close").alias("lo"),
        F.max("close").alias("hi"),
    )
    return with_ticker(per_stock, stocks).groupBy("ticker").agg(
        round_half_up(F.try_divide(F.sum("s"), F.sum("n").cast("double"))).alias("avg_closing_price"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
    )


def total_dividends(stocks: DataFrame, dividends: DataFrame) -> DataFrame:
    """Dividends per stored ticker in dollars; 0.0 for tickers that never paid."""
    per_stock = dividends.groupBy("stock_id").agg(F.sum("dividend").alias("cents"))
    return (
        stocks.select("stock_id", "ticker")
        .join(per_stock, "stock_id", "left")
        .groupBy("ticker")
        .agg(cents_to_dollars(F.sum("cents")).alias("total_dividends"))
    )


def dividend_yield(stocks: DataFrame, stock_prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Dividends of the twelve months up to each ticker's latest close, in dollars and as a fraction of it.

    A payout that several loads stored counts once. Tickers without a dated close are absent;
    the yield is null if the close is zero.
    """
    latest = stock_prices.where("date is not null and close is not null").groupBy("stock_id").agg(
        F.max_by(F.struct("date", "close"), F.struct("date", "price_id")).alias("last")
    )
    known = stocks.select("stock_id", "ticker").join(latest, "stock_id").select(
        "stock_id", "ticker", F.col("last.date").alias("close_date"), F.col("last.close").alias("close")
    )
    payouts = dividends.where("date is not null and dividend is not null").select("stock_id", "date", "dividend").distinct()
    paid = (
        payouts.join(known.select("stock_id", "close_date"), "stock_id")
        .where("date > close_date - 10000 and date <= close_date")
        .groupBy("stock_id").agg((F.sum("dividend") / 100).alias("paid"))
    )
    total = F.coalesce("paid", F.lit(0.0))
    return known.join(paid, "stock_id", "left").select(
        "ticker", "close_date", "close", total.alias("dividends_12m"), F.try_divide(total, "close").alias("dividend_yield")
    )


def insider_counts(stocks: DataFrame, insider_transactions: DataFrame) -> DataFrame:
    """Stored insider rows per ticker (repeats included); tickers with none are absent."""
    per_stock = insider_transactions.groupBy("stock_id").agg(F.count("transaction_id").alias("n"))
    return with_ticker(per_stock, stocks).groupBy("ticker").agg(
        F.sum("n").cast("bigint").alias("total_transactions")
    )


def avg_sentiment(stocks: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Mean stored sentiment per ticker (2 places), each article row weighing the same."""
    per_stock = sentiments.groupBy("stock_id").agg(
        F.sum("sentiment").alias("s"), F.count("sentiment").alias("n")
    )
    return with_ticker(per_stock, stocks).groupBy("ticker").agg(
        round_half_up(F.try_divide(F.sum("s"), F.sum("n").cast("double"))).alias("avg_sentiment")
    )


def _extreme_parts() -> list:
    """Aggregates giving the lowest close with its earliest date and the highest close with its
    earliest date, as (close, date) structs; they combine partially, so hot tickers split."""
    date_for_min = F.coalesce(F.col("date"), F.lit(_LAST_DAY))
    date_for_max = -F.coalesce(F.col("date").cast("bigint"), F.lit(_LAST_DAY).cast("bigint"))
    close = F.col("close")
    return [
        F.min(F.when(close.isNotNull(), F.struct(close.alias("c"), date_for_min.alias("d")))).alias("lo"),
        F.max(F.when(close.isNotNull(), F.struct(close.alias("c"), date_for_max.alias("d")))).alias("hi"),
    ]


def _extreme_columns() -> list:
    return [
        F.col("lo.c").alias("min_price"),
        F.when(F.col("lo.d") != _LAST_DAY, F.col("lo.d")).cast("int").alias("min_date"),
        F.col("hi.c").alias("max_price"),
        F.when(F.col("hi.d") != -_LAST_DAY, -F.col("hi.d")).cast("int").alias("max_date"),
    ]


def price_summary(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Every price figure per ticker with stored bars, from one scan and aggregation:
    n_bars, avg_closing_price, min_price, max_price, min_date, max_date."""
    per_stock = stock_prices.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.sum("close").alias("s"),
        F.count("close").alias("n"),
        *_extreme_parts(),
    )
    return with_ticker(per_stock, stocks).groupBy("ticker").agg(
        F.sum("n_bars").alias("n_bars"),
        round_half_up(F.try_divide(F.sum("s"), F.sum("n").cast("double"))).alias("avg_closing_price"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    ).select("ticker", "n_bars", "avg_closing_price", *_extreme_columns())


def close_extremes(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Lowest and highest close per ticker, each with the earliest date it occurred."""
    per_stock = stock_prices.groupBy("stock_id").agg(*_extreme_parts())
    per_ticker = with_ticker(per_stock, stocks).groupBy("ticker").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return per_ticker.where(F.col("lo").isNotNull()).select("ticker", *_extreme_columns())


def distinct_tickers(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Tickers with at least one stored bar."""
    ids = stock_prices.select("stock_id").distinct()
    return with_ticker(ids, stocks).select("ticker").distinct()


# ----- row-level views ------------------------------------------------------------------------
def price_trend(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Every stored close with its ticker, ordered by ticker then date (a range-partitioned sort)."""
    return with_ticker(stock_prices.select("stock_id", "date", "close"), stocks).select(
        "ticker", "date", "close"
    ).orderBy("ticker", "date")


def stocks_with_dividends(stocks: DataFrame, dividends: DataFrame) -> DataFrame:
    """Each stocks row with each of its dividend rows, or one empty row when it has none."""
    return stocks.select("stock_id", "ticker").join(
        dividends.select("stock_id", "dividend_id", "date", "dividend"), "stock_id", "left"
    )


def select_tickers(watchlist: DataFrame, stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Stored bars of tickers that equal a watchlist ticker exactly."""
    watched = watchlist.select("ticker").distinct()
    return with_ticker(stock_prices, stocks).join(watched, "ticker", "left_semi").select(
        "ticker", "price_id", "date", "open", "close", "high", "low"
    )


def bar_positions(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Stored bars with their ticker and 0-based ``position`` in (date, price_id) order.

    The position is the running bar count of earlier days (a window over one row
    per ticker-day, bounded by the calendar) plus the bar's rank within its day,
    so no task has to hold a whole ticker's history.
    """
    bars = with_ticker(stock_prices.select("stock_id", "price_id", "date", "close"), stocks).withColumn(
        "day", F.coalesce(F.col("date"), F.lit(_LAST_DAY))
    )
    per_day = bars.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("n_day"))
    earlier = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_day.select(
        "ticker", "day", F.coalesce(F.sum("n_day").over(earlier), F.lit(0)).alias("start")
    )
    in_day = Window.partitionBy("ticker", "day").orderBy("price_id")
    return bars.join(starts, ["ticker", "day"]).withColumn(
        "position", F.col("start") + F.row_number().over(in_day) - 1
    ).drop("start", "day")


def _trailing(placed: DataFrame, reach: int, values) -> DataFrame:
    """Add columns computed from each bar and the ``reach`` bars before it.

    ``values(window)`` gives the columns by name for a window ordered by position. A ticker's
    bars are cut into blocks of some thousand positions, each block also gets copies of the
    last ``reach`` bars before it, and every block is an ordinary window: a ticker with any
    number of bars spreads over the cluster, and few bars travel twice.
    """
    size = max(_BLOCK_BARS, reach)
    block = F.floor(F.col("position") / size)
    last_bars = F.col("position") % size >= size - reach
    blocks = placed.withColumn("block", F.explode(F.when(last_bars, F.array(block, block + 1)).otherwise(F.array(block))))
    window = Window.partitionBy("ticker", "block").orderBy("position")
    return blocks.withColumns(values(window)).where(F.col("block") == block).drop("block")


def moving_average(stocks: DataFrame, stock_prices: DataFrame, window: int = 7) -> DataFrame:
    """Trailing mean of ``window`` bars per ticker, in (date, price_id) order.

    Null for a ticker's first ``window - 1`` bars and whenever a close in the frame is null.
    """
    def mean(ordered) -> dict:
        frame = ordered.rowsBetween(1 - window, 0)
        return {"mean": F.when(F.count("close").over(frame) == window, F.sum("close").over(frame) / window)}

    return _trailing(bar_positions(stocks, stock_prices), window - 1, mean).select(
        "ticker", "price_id", "date", "close", F.col("mean").alias(f"{window}_day_avg")
    )


def price_returns(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Close-to-close return of every stored bar against the ticker's previous bar.

    Null for a ticker's first bar and when either close is null or the previous close is 0.
    """
    placed = _trailing(bar_positions(stocks, stock_prices), 1, lambda w: {"prev_close": F.lag("close").over(w)})
    change = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    return placed.select("ticker", "price_id", "date", "close", "prev_close", change.alias("daily_return"))


def price_return_extremes(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Per ticker, the largest close-to-close gain and drop with the earliest date of each.

    One row per ticker with at least one return; (return, date) structs combine
    partially, so a hot ticker splits across tasks.
    """
    returns = price_returns(stocks, stock_prices).where(F.col("daily_return").isNotNull())
    date_key = F.coalesce(F.col("date"), F.lit(_LAST_DAY)).cast("bigint")
    per_ticker = returns.groupBy("ticker").agg(
        F.max(F.struct(F.col("daily_return").alias("r"), (-date_key).alias("d"))).alias("best"),
        F.min(F.struct(F.col("daily_return").alias("r"), date_key.alias("d"))).alias("worst"),
    )
    return per_ticker.select(
        "ticker",
        F.col("best.r").alias("best_return"),
        F.when(F.col("best.d") != -_LAST_DAY, -F.col("best.d")).cast("int").alias("best_date"),
        F.col("worst.r").alias("worst_return"),
        F.when(F.col("worst.d") != _LAST_DAY, F.col("worst.d")).cast("int").alias("worst_date"),
    )


def insider_activity(stocks: DataFrame, insider_transactions: DataFrame) -> DataFrame:
    """Stored insider trades per ticker and month (yyyyMM of the trade date): trade counts by
    direction and net shares changed. Repeated loads of one trade count each time."""
    trades = insider_transactions.where(F.col("transaction_date").isNotNull()).withColumn(
        "month", (F.col("transaction_date") / 100).cast("int")
    )
    per_stock = trades.groupBy("stock_id", "month").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count(F.when(F.col("change") > 0, 1)).alias("n_buys"),
        F.count(F.when(F.col("change") < 0, 1)).alias("n_sells"),
        F.sum("change").alias("net_change"),
    )
    return with_ticker(per_stock, stocks).groupBy("ticker", "month").agg(
        F.sum("n_trades").cast("bigint").alias("n_trades"),
        F.sum("n_buys").cast("bigint").alias("n_buys"),
        F.sum("n_sells").cast("bigint").alias("n_sells"),
        F.sum("net_change").cast("bigint").alias("net_change"),
    )


def ticker_articles(stocks: DataFrame, news: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Stored article scores with their ticker, and url and title when the news row exists."""
    return with_ticker(sentiments, stocks).join(
        news.select("news_id", "url", "title"), "news_id", "left"
    ).select("sentiment_id", "ticker", "news_id", "url", "title", "sentiment")


def ticker_overview(
    stocks: DataFrame,
    stock_prices: DataFrame,
    dividends: DataFrame,
    insider_transactions: DataFrame,
    sentiments: DataFrame,
) -> DataFrame:
    """One dashboard row per stocks row; prices are scanned once for every price figure."""
    prices = price_summary(stocks, stock_prices)
    return (
        stocks.select("ticker")
        .join(prices, "ticker", "left")
        .join(total_dividends(stocks, dividends), "ticker", "left")
        .join(insider_counts(stocks, insider_transactions), "ticker", "left")
        .join(avg_sentiment(stocks, sentiments), "ticker", "left")
        .select(
            "ticker",
            F.coalesce(F.col("n_bars"), F.lit(0)).cast("bigint").alias("n_bars"),
            "avg_closing_price",
            "min_price",
            "max_price",
            "min_date",
            "max_date",
            F.coalesce(F.col("total_dividends"), F.lit(0.0)).alias("total_dividends"),
            F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
            "avg_sentiment",
        )
    )
