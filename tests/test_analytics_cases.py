"""Hand-computed per-ticker analytics on three made-up tickers."""

import datetime as dt

import pytest

from tickerlake.operators import analytics

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    stocks = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC")], "stock_id bigint, ticker string")
    days = [2, 3, 4, 5, 8, 9, 10, 11]
    closes = [10.0, 12.0, 8.0, 12.0, 8.0, 11.0, 9.0, 11.75]
    prices = [(i + 1, 1, 20240100 + d, c, c, c, c) for i, (d, c) in enumerate(zip(days, closes))]
    prices += [(20, 2, 20240102, 5.0, 5.0, 5.0, 5.0), (21, 2, 20240103, None, None, None, None),
               (22, 2, 20240104, 7.0, 7.0, 7.0, 7.0)]
    stock_prices = spark.createDataFrame(
        prices, "price_id bigint, stock_id bigint, date int, open double, close double, high double, low double"
    )
    dividends = spark.createDataFrame(
        [(1, 1, 20240101, 25), (2, 1, 20240201, 25), (3, 1, 20240301, 24), (4, 2, 20240101, 20)],
        "dividend_id bigint, stock_id bigint, date int, dividend bigint",
    )
    insider = spark.createDataFrame(
        [(1, 1, 20240101, 20240101, 100, 1, 1), (2, 1, 20240101, 20240101, 100, 1, 1),
         (3, 3, 20240101, 20240101, 100, 1, 1)],
        "transaction_id bigint, stock_id bigint, filing_date int, transaction_date int, "
        "transaction_price bigint, share bigint, change bigint",
    )
    sentiments = spark.createDataFrame(
        [(1, 1, 1, 0.5), (2, 2, 1, 0.0), (3, 3, 1, 0.25), (4, 4, 2, -0.125)],
        "sentiment_id bigint, news_id bigint, stock_id bigint, sentiment double",
    )
    return stocks, stock_prices, dividends, insider, sentiments


def by_ticker(df):
    return {r["ticker"]: r for r in df.collect()}


def test_close_stats(tables):
    stocks, prices, *_ = tables
    got = by_ticker(analytics.close_stats(stocks, prices))
    assert set(got) == {"AAA", "BBB"}
    assert (got["AAA"].avg_closing_price, got["AAA"].min_price, got["AAA"].max_price) == (10.22, 8.0, 12.0)
    assert (got["BBB"].avg_closing_price, got["BBB"].min_price, got["BBB"].max_price) == (6.0, 5.0, 7.0)


def test_dividends_insider_sentiment(tables):
    stocks, _, dividends, insider, sentiments = tables
    assert {k: r.total_dividends for k, r in by_ticker(analytics.total_dividends(stocks, dividends)).items()} == {
        "AAA": 0.74, "BBB": 0.2, "CCC": 0.0}
    assert {k: r.total_transactions for k, r in by_ticker(analytics.insider_counts(stocks, insider)).items()} == {
        "AAA": 2, "CCC": 1}
    assert {k: r.avg_sentiment for k, r in by_ticker(analytics.avg_sentiment(stocks, sentiments)).items()} == {
        "AAA": 0.25, "BBB": -0.13}


def test_close_extremes(tables):
    stocks, prices, *_ = tables
    got = by_ticker(analytics.close_extremes(stocks, prices))
    assert (got["AAA"].min_date, got["AAA"].max_date) == (20240104, 20240103)
    assert (got["BBB"].min_date, got["BBB"].max_date) == (20240102, 20240104)
    assert "CCC" not in got


def test_moving_average(tables):
    stocks, prices, *_ = tables
    rows = sorted(analytics.moving_average(stocks, prices).collect(), key=lambda r: (r.ticker, r.date))
    aaa = [r["7_day_avg"] for r in rows if r.ticker == "AAA"]
    assert aaa[:6] == [None] * 6 and aaa[6] == pytest.approx(10.0) and aaa[7] == pytest.approx(10.25)
    assert [r["7_day_avg"] for r in rows if r.ticker == "BBB"] == [None] * 3


def test_ticker_overview_defaults(tables):
    stocks, prices, dividends, insider, sentiments = tables
    got = by_ticker(analytics.ticker_overview(stocks, prices, dividends, insider, sentiments))
    assert got["CCC"].n_bars == 0 and got["CCC"].total_dividends == 0.0 and got["CCC"].avg_sentiment is None
    assert got["BBB"].total_transactions == 0 and got["AAA"].n_bars == 8


def test_windows_across_blocks_of_bars(spark, monkeypatch):
    monkeypatch.setattr(analytics, "_BLOCK_BARS", 8)
    stocks = spark.createDataFrame([(1, "AAA")], "stock_id long, ticker string")
    prices = spark.range(40).selectExpr("id as price_id", "1L as stock_id", "cast(20240101 + id div 2 as int) as date", "double(id * id) as close")
    means = {r.price_id: r["7_day_avg"] for r in analytics.moving_average(stocks, prices).collect()}
    assert means == {i: None if i < 6 else sum(j * j for j in range(i - 6, i + 1)) / 7 for i in range(40)}
    before = {r.price_id: r.prev_close for r in analytics.price_returns(stocks, prices).collect()}
    assert before == {i: float((i - 1) ** 2) if i else None for i in range(40)}
