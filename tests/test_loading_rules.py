"""Loader rules on small made-up feeds: caps, conversions, absent versus null, dedup and claims."""

import datetime as dt

import pytest
from builders import FETCH, bar, json_response, write_folder
from pyspark.sql import functions as F

from tickerlake.plans import ingest, jobs
from tickerlake.sources.warehouse import Warehouse

DEC = [dt.date(2024, 12, d) for d in (2, 3, 4, 5, 6, 9, 10, 11)]


def stocks_rows(*tickers):
    return [(i + 1, t) for i, t in enumerate(tickers)]


def test_price_cap_over_three_runs(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "in",
        watchlist=[("AAA", 1)],
        price_feed=[bar("AAA", d, 10.0 + i) for i, d in enumerate(DEC)],
    )
    wh = Warehouse(spark, str(tmp_path / "wh"), snapshot=folder)
    inputs = ingest.LandedInputs.read(spark, folder)
    added = []
    for _ in range(3):
        counts = {r.table_name: r.rows_added for r in ingest.ingest_all(wh, inputs, max_rows=6).collect()}
        added.append(counts["stock_prices"])
    assert added == [6, 2, 0]
    assert wh.table("stocks").count() == 1
    # Dividends and insider feeds are empty, so reruns add nothing there either.
    assert wh.table("dividends").count() == 0


def test_same_day_bars_kept_and_stored_days_never_revised(spark, tmp_path):
    day = dt.date(2024, 12, 2)
    folder = write_folder(
        spark, tmp_path / "in",
        watchlist=[("AAA", 1)],
        stocks=stocks_rows("AAA"),
        stock_prices=[(7, 1, 20241203, 1.0, 1.0, 1.0, 1.0)],
        price_feed=[bar("AAA", day, 10.0), bar("AAA", day, 11.0, hour=10, minute=31),
                    bar("AAA", dt.date(2024, 12, 3), 99.0)],
    )
    rows = jobs.ingest_prices(spark, folder).collect()
    assert sorted(r.close for r in rows) == [10.0, 11.0]
    assert all(r.price_id > 7 for r in rows) and len({r.price_id for r in rows}) == 2


def test_nan_prices_become_null(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "in",
        watchlist=[("AAA", 1)],
        price_feed=[bar("AAA", DEC[0], 1.0), bar("AAA", DEC[1], float("nan")), bar("AAA", DEC[2], 3.0)],
    )
    wh = Warehouse(spark, str(tmp_path / "wh"), snapshot=folder)
    ingest.ingest_all(wh, ingest.LandedInputs.read(spark, folder))
    from tickerlake.operators import analytics
    stats = analytics.close_stats(wh.table("stocks"), wh.table("stock_prices")).first()
    assert (stats.avg_closing_price, stats.max_price) == (2.0, 3.0)


def dividend_folder(spark, path, records):
    return write_folder(
        spark, path,
        watchlist=[("AAA", 1)],
        dividend_feed=[json_response("AAA", {"symbol": "AAA", "historical": records})],
    )


def test_dividend_skips_do_not_use_cap_and_zero_is_kept(spark, tmp_path):
    records = [{"dividend": 0.3}, {"date": "2024-01-02", "dividend": None}, {"date": "2024-01-03", "dividend": 0},
               {"date": "2024-1-4", "dividend": 0.25}, {"date": "2024-01-05", "dividend": 0.24}]
    rows = jobs.ingest_dividends(spark, dividend_folder(spark, tmp_path / "in", records), max_rows=2).collect()
    assert sorted((r.date, r.dividend) for r in rows) == [(20240103, 0), (20240104, 25)]


def test_cents_truncate(spark, tmp_path):
    records = [{"date": "2024-01-0%d" % (i + 1), "dividend": v} for i, v in enumerate([0.29, 0.205, 19.99, "150.25"])]
    rows = jobs.read_dividend_feed(spark, dividend_folder(spark, tmp_path / "in", records)).collect()
    assert [r.cents for r in sorted(rows, key=lambda r: r.pos)] == [28, 20, 1998, 15025]


def test_dividends_append_again_on_rerun(spark, tmp_path):
    records = [{"date": "2024-01-02", "dividend": 0.5}, {"date": "2024-04-02", "dividend": 0.5}]
    folder = dividend_folder(spark, tmp_path / "in", records)
    wh = Warehouse(spark, str(tmp_path / "wh"), snapshot=folder)
    inputs = ingest.LandedInputs.read(spark, folder)
    ingest.ingest_all(wh, inputs)
    ingest.ingest_all(wh, inputs)
    assert wh.table("dividends").count() == 4
    ids = [r.dividend_id for r in wh.table("dividends").collect()]
    assert len(set(ids)) == 4


def test_bad_date_rejected_and_later_records_load(spark, tmp_path):
    records = [{"date": "2024-02-30", "dividend": 0.1}, {"date": "2024-02-28", "dividend": 0.1}]
    folder = dividend_folder(spark, tmp_path / "in", records)
    rows = jobs.ingest_dividends(spark, folder).collect()
    assert [r.date for r in rows] == [20240228]
    rejects = jobs.feed_rejects(spark, folder).collect()
    assert [(r.feed, r.pos, r.reason) for r in rejects] == [("dividends", 0, "bad_date")]


def insider_folder(spark, path, records):
    return write_folder(
        spark, path,
        watchlist=[("AAA", 1)],
        insider_feed=[json_response("AAA", {"data": records, "symbol": "AAA"})],
    )


def test_insider_absent_versus_null(spark, tmp_path):
    base = {"filingDate": "2024-01-03", "transactionDate": "2024-01-02", "change": 5}
    records = [dict(base), dict(base, share=None, transactionPrice=1.5), dict(base, transactionPrice=None),
               dict(base, filingDate=""), dict(base, share=12, transactionPrice="2.5")]
    folder = insider_folder(spark, tmp_path / "in", records)
    got = {r.pos: r for r in jobs.read_insider_feed(spark, folder).collect()}
    assert (got[0].share, got[0].price_cents, got[0].share_given) == (0, 0, False)
    assert (got[1].share, got[1].price_cents, got[1].share_given) == (None, 150, True)
    assert got[2].price_cents is None
    valid = {r.pos for r in jobs.valid_insider(spark, folder).collect()}
    assert valid == {0, 1, 4}
    reasons = {r.pos: r.reason for r in jobs.feed_rejects(spark, folder).collect()}
    assert reasons == {2: "bad_amount", 3: "missing_date"}


def article(url=..., title="t", scores=None):
    a = {"title": title}
    if url is not ...:
        a["url"] = url
    if scores is not None:
        a["entities"] = [({} if s is ... else {"sentiment_score": s}) for s in scores]
    return a


def news_page(symbol, page, articles, status=200, fetched_at=FETCH):
    return json_response(symbol, {"meta": {"page": page}, "data": articles}, page=page, status=status,
                         language="en", fetched_at=fetched_at)


def test_absent_urls_collapse_and_null_urls_stay(spark, tmp_path):
    arts = [article(), article(), article(url=None), article(url=None)]
    folder = write_folder(spark, tmp_path / "in", watchlist=[("AAA", 1)],
                          news_feed=[news_page("AAA", 1, arts), news_page("AAA", 2, [])])
    rows = jobs.ingest_news(spark, folder, max_rows=None).collect()
    assert sorted((r.url or "") for r in rows) == ["", "", "No URL"]
    assert len({r.news_id for r in rows}) == 3


def test_sentiment_mean_and_null_score_rejects(spark, tmp_path):
    arts = [article(url="u1", scores=[0.5, ..., 0.25]), article(url="u2"), article(url="u3", scores=[0.1, None]),
            article(url="u4", scores=[])]
    folder = write_folder(spark, tmp_path / "in", watchlist=[("AAA", 1)], news_feed=[news_page("AAA", 1, arts)])
    got = {r.pos: r for r in jobs.article_sentiment(spark, folder).collect()}
    assert got[0].sentiment == pytest.approx(0.375) and not got[0].rejected
    assert got[1].sentiment == 0.0 and got[3].sentiment == 0.0
    assert got[2].rejected and got[2].sentiment is None
    loaded = {r.url for r in jobs.ingest_news(spark, folder).collect()}
    assert loaded == {"u1", "u2", "u4"}


def test_later_ticker_takes_what_an_earlier_cap_left(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "in",
        watchlist=[("AAA", 1), ("BBB", 2)],
        news_feed=[news_page("AAA", 1, [article(url="u1"), article(url="u2")]),
                   news_page("BBB", 1, [article(url="u1"), article(url="u2"), article(url="u3")])],
    )
    got = sorted((r.ticker, r.url) for r in jobs.claim_articles(spark, folder, max_rows=1).collect())
    assert got == [("AAA", "u1"), ("BBB", "u2")]


def test_pages_stop_at_first_empty_page(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "in", watchlist=[("AAA", 1)],
        news_feed=[news_page("AAA", 1, [article(url="a")]), news_page("AAA", 2, []),
                   news_page("AAA", 3, [article(url="c")])],
    )
    assert [r.url for r in jobs.read_news_feed(spark, folder).collect()] == ["a"]


def test_failed_page_ends_reading(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "in", watchlist=[("AAA", 1)],
        news_feed=[news_page("AAA", 1, [article(url="a")]), news_page("AAA", 2, [article(url="b")], status=429),
                   news_page("AAA", 3, [article(url="c")])],
    )
    assert [r.url for r in jobs.read_news_feed(spark, folder).collect()] == ["a"]
    failed = jobs.failed_payloads(spark, folder).collect()
    assert [(r.feed, r.page, r.reason) for r in failed] == [("news", 2, "status")]


def test_watched_ticker_without_payloads_is_registered(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", watchlist=[("AAA", 1), ("ZZZ", 2)],
                          stocks=stocks_rows("AAA"),
                          price_feed=[bar("AAA", DEC[0], 1.0)])
    wh = Warehouse(spark, str(tmp_path / "wh"), snapshot=folder)
    counts = {r.table_name: r.rows_added for r in ingest.ingest_all(wh, ingest.LandedInputs.read(spark, folder)).collect()}
    assert counts["stocks"] == 1
    stocks = {r.ticker: r.stock_id for r in wh.table("stocks").collect()}
    assert stocks["ZZZ"] == 2
    from tickerlake.operators import analytics
    totals = {r.ticker: r.total_dividends for r in analytics.total_dividends(wh.table("stocks"), wh.table("dividends")).collect()}
    assert totals["ZZZ"] == 0.0
    assert "ZZZ" not in {r.ticker for r in analytics.close_stats(wh.table("stocks"), wh.table("stock_prices")).collect()}


def test_register_twice_adds_nothing(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", watchlist=[("abc", 1), (" abc ", 2), ("ABC", 3), ("ABC", 4)],
                          stocks=[(10, "ABC")])
    wh = Warehouse(spark, str(tmp_path / "wh"), snapshot=folder)
    inputs = ingest.LandedInputs.read(spark, folder)
    first = {r.table_name: r.rows_added for r in ingest.ingest_all(wh, inputs).collect()}
    second = {r.table_name: r.rows_added for r in ingest.ingest_all(wh, inputs).collect()}
    assert first["stocks"] == 2 and second["stocks"] == 0
    assert sorted(r.stock_id for r in wh.table("stocks").collect()) == [10, 11, 12]
    assert wh.table("stocks").where(F.col("ticker") == "ABC").first().stock_id == 10
