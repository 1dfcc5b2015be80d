"""Merged stocks and tables built anew from the feeds, on invented rows worked out by hand."""

import datetime as dt

from builders import bar, json_response, write_folder

from tickerlake import schemas
from tickerlake.plans import jobs


def rows_of(spark, folder, name):
    return sorted(map(tuple, spark.read.parquet(f"{folder}/{name}.parquet").collect()), key=str)


def test_merged_tickers(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "t", stocks=[(5, "AAA"), (2, " aaa\r\n"), (3, "bbb"), (4, "CCC"), (6, "ß"), (7, "a b"), (8, "AAA\u00a0")],
        stock_prices=[(1, 5, 20240102, None, 1.0, None, None), (2, 2, 20240102, None, 1.0, None, None), (3, 99, None, None, None, None, None)],
        dividends=[(1, 5, 20240102, 5), (2, 3, 20240102, 5)], insider_transactions=[(1, None, 1, 1, 1, 1, 1)],
        news=[(1, "u", "t")], sentiments=[(1, 1, 5, 0.5)],
    )
    new = str(tmp_path / "new")
    assert {tuple(r) for r in jobs.merge_tickers(spark, folder, new).collect()} == {
        (5, "AAA", 2, "AAA", 3), (2, " aaa\r\n", 2, "AAA", 0), (3, "bbb", 3, "BBB", 0), (7, "a b", 7, "A B", 0)}
    assert rows_of(spark, new, "stocks") == [(2, "AAA"), (3, "BBB"), (4, "CCC"), (6, "ß"), (7, "A B"), (8, "AAA\u00a0")]
    assert [r[:2] for r in rows_of(spark, new, "stock_prices")] == [(1, 2), (2, 2), (3, 99)]
    assert rows_of(spark, new, "dividends") == [(1, 2, 20240102, 5), (2, 3, 20240102, 5)]
    assert rows_of(spark, new, "insider_transactions") == [(1, None, 1, 1, 1, 1, 1)]
    assert rows_of(spark, new, "sentiments") == [(1, 1, 2, 0.5)] and rows_of(spark, new, "news") == [(1, "u", "t")]
    assert jobs.merge_tickers(spark, new).count() == 0


def test_tables_rebuilt_from_feeds(spark, tmp_path):
    early, late = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 2)
    day, nan = dt.date(2020, 1, 2), float("nan")

    def paid(*amounts):
        return {"historical": [{"date": "2024-01-02", "dividend": a} for a in amounts]}

    def traded(filed, change):
        return {"filingDate": filed, "transactionDate": "2024-01-01", "change": change}

    def written(uuid, url, score):
        return {"uuid": uuid, "url": url, "title": url, "entities": [{"symbol": "AAA", "sentiment_score": score}]}

    folder = write_folder(
        spark, tmp_path / "t", watchlist=[("BBB", 1), ("AAA", 2), ("AAA", 2), ("CCC", 3)],
        stocks=[(7, "OLD")], stock_prices=[(1, 7, 20240102, None, 1.0, None, None)],
        price_feed=[bar("AAA", day, 1.0, early, open_=4.0), bar("AAA", day, 2.0, late, open_=nan), bar("AAA", day, nan, late, hour=5),
                    bar("aaa", day, 9.0), bar("AAA", day, 2.0, late, open_=nan)],
        dividend_feed=[json_response("AAA", paid(1.0), fetched_at=early), json_response("AAA", paid(0.5, 0.5, "x"), fetched_at=late),
                       json_response("AAA", paid(0.5, 0.5, "x"), fetched_at=late), json_response("AAA", None, status=500)],
        insider_feed=[json_response("BBB", {"data": [traded("2024-01-03", 1), traded("2024-01-04", 2)]}, fetched_at=early),
                      json_response("BBB", {"data": [traded("2024-01-04", 3), traded("2024-01-03", "x")]}, fetched_at=late)],
        news_feed=[
            json_response("AAA", {"data": [written("a", "u", 0.4), written("b", "u", None), written(None, "u", 0.0)]}, language="en", fetched_at=early),
            json_response("BBB", {"data": [written("a", "v", 0.8), written(None, "u", 0.2)]}, language="en", fetched_at=early),
            json_response("BBB", {"data": [written("b", "w", 0.5)]}, language="en", fetched_at=late)],
    )
    new = str(tmp_path / "new")
    found = {r.ticker: tuple(r)[1:] for r in jobs.rebuild_from_feeds(spark, folder, new).collect()}
    assert found == {
        "AAA": (1, 2.0, 2.0, 2.0, 20200102, 20200102, 1.0, 0, 0.0), "BBB": (0, None, None, None, None, None, 0.0, 2, 0.5),
        "CCC": (0, None, None, None, None, None, 0.0, 0, None)}
    assert rows_of(spark, new, "stocks") == [(1, "BBB"), (2, "AAA"), (3, "CCC")]
    assert rows_of(spark, new, "stock_prices") == [(1, 2, 20200102, 4.0, 2.0, 2.0, 2.0)]
    assert [r[-1] for r in rows_of(spark, new, "insider_transactions")] == [1, 3]
    assert rows_of(spark, new, "news") == [(1, "v", "v"), (2, "u", "u"), (3, "u", "u"), (4, "w", "w")]
    assert rows_of(spark, new, "sentiments") == [(1, 1, 1, 0.8), (2, 2, 1, 0.2), (3, 3, 2, 0.0), (4, 4, 1, 0.5)]
    assert {(r[0], r[5]) for r in rows_of(spark, new, "rejected_records")} == {
        ("dividends", "bad_amount"), ("insider", "bad_integer"), ("news", "null_score")}
    assert len(rows_of(spark, new, "failed_payloads")) == 1
    for name, schema in schemas.STORED.items():
        assert spark.read.parquet(f"{new}/{name}.parquet").dtypes == [(f.name, f.dataType.simpleString()) for f in schema]
