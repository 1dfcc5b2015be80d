"""Dividend yield on a few invented rows, worked out by hand."""

from tickerlake.operators import analytics


def test_dividend_yield(spark):
    stocks = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "DDD")], "stock_id long, ticker string")
    prices = spark.createDataFrame(
        [(1, 1, 20240102, 9.0), (2, 1, 20240630, 50.0), (3, 1, 20240630, 40.0), (4, 1, 20240701, None), (5, 1, None, 1.0),
         (6, 2, 20240630, 0.0), (7, 3, 20240630, 5.0), (8, 9, 20240630, 5.0)],
        "price_id long, stock_id long, date int, close double")
    dividends = spark.createDataFrame(
        [(1, 1, 20230630, 999), (2, 1, 20230701, 100), (3, 1, 20230701, 100), (4, 1, 20230701, 50), (5, 1, 20240630, 50),
         (6, 1, 20240701, 999), (7, 1, None, 999), (8, 1, 20240101, None), (9, 2, 20240101, 100), (10, 4, 20240101, 100)],
        "dividend_id long, stock_id long, date int, dividend long")
    got = {tuple(r) for r in analytics.dividend_yield(stocks, prices, dividends).collect()}
    assert got == {("AAA", 20240630, 40.0, 2.0, 0.05), ("BBB", 20240630, 0.0, 1.0, None), ("CCC", 20240630, 5.0, 0.0, 0.0)}
