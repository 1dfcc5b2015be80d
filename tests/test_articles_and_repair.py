"""News about companies and corrections of stored tables, on invented rows worked out by hand."""

import datetime as dt

from builders import bar, json_response, write_folder

from tickerlake.plans import jobs


def article(uuid, day, *entities):
    return {"uuid": uuid, "url": "u", "published_at": day, "entities": [dict(zip(("symbol", "sentiment_score"), e)) for e in entities]}


def test_news_about_companies(spark, tmp_path):
    both = article("a", "2024-01-10T23:00:00.000000Z", ("AAA", 0.5), ("BBB", None))
    again = article("a", "2024-01-09T08:00:00.000000Z", ("AAA", 0.1))
    folder = write_folder(
        spark, tmp_path / "t", stocks=[(1, "AAA"), (2, "BBB")],
        stock_prices=[(1, 1, 20240108, None, 10.0, None, None), (2, 1, 20240108, None, 8.0, None, None),
                      (3, 1, 20240109, None, 99.0, None, None), (4, 1, 20240202, None, 12.0, None, None),
                      (5, 1, 20240203, None, None, None, None), (6, 9, 20240203, None, 1.0, None, None)],
        dividends=[(1, 1, 20240301, 50), (2, 1, 20240301, 50), (3, 1, 20240301, None), (4, 2, None, 5)],
        insider_transactions=[(1, 2, 20240105, 20240104, 0, 5, -3), (2, 2, 20240105, 20240104, 0, 5, -3)],
        news_feed=[json_response("AAA", {"data": [both, article(None, None, ("AAA", 1.0), (None, 1.0))]}, language="en"),
                   json_response("BBB", {"data": [again, article("b", "soon", ("ZZZ", "x"))]}, language="en")],
    )
    found = {tuple(r) for r in jobs.mention_sentiment(spark, folder).collect()}
    assert found == {("AAA", 2, 0.65), ("BBB", 1, 0.0), ("ZZZ", 1, 0.0)}
    # A null score and a text that is no number are no scores.
    assert {tuple(r) for r in jobs.unscored_articles(spark, folder).collect()} == {("BBB", 1), ("ZZZ", 1)}
    moves = {r.ticker: r for r in jobs.news_price_reaction(spark, folder).collect()}
    assert moves.keys() == {"AAA", "BBB"} and tuple(moves["BBB"])[4:] == (None, None, None)
    assert tuple(moves["AAA"])[:3] == ("a", "AAA", 20240109) and abs(moves["AAA"].score - 0.3) < 1e-12
    assert (moves["AAA"].close_before, moves["AAA"].close_after, moves["AAA"].reaction) == (8.0, 12.0, 0.5)
    panel = {(r.ticker, r.month): tuple(r)[2:] for r in jobs.monthly_panel(spark, folder).collect()}
    assert panel.keys() == {("AAA", 202401), ("AAA", 202402), ("AAA", 202403), ("BBB", 202401)}
    assert panel["AAA", 202402] == (2, 12.0, 12.0 / 99.0 - 1, 0.0, 0, 0, None)
    assert panel["AAA", 202403] == (0, None, None, 0.5, 0, 0, None)
    assert panel["BBB", 202401] == (0, None, None, 0.0, -3, 1, 0.0)


def test_refreshed_prices(spark, tmp_path):
    day, late = dt.date(2024, 12, 2), dt.datetime(2024, 12, 30, 12)
    folder = write_folder(
        spark, tmp_path / "t", stocks=[(1, "AAA")],
        stock_prices=[(1, 1, 20241202, 1.0, 1.0, None, 1.0), (2, 1, 20241203, 5.0, 5.0, 5.0, 5.0), (3, 7, 20241202, 1.0, 1.0, 1.0, 1.0)],
        price_feed=[bar("AAA", day, 3.0, late), bar("AAA", day, 2.0, open_=float("nan")), bar("AAA", dt.date(2024, 12, 4), 9.0)],
    )
    changed = jobs.refresh_prices(spark, folder, str(tmp_path / "new")).collect()
    assert [tuple(r) for r in changed] == [(1, "AAA", 20241202, 1.0, 1.0, 2.0, 2.0, 2.0)]
    after = spark.read.parquet(str(tmp_path / "new" / "stock_prices.parquet"))
    assert sorted(map(tuple, after.collect())) == [
        (1, 1, 20241202, 1.0, 2.0, 2.0, 2.0), (2, 1, 20241203, 5.0, 5.0, 5.0, 5.0), (3, 7, 20241202, 1.0, 1.0, 1.0, 1.0)]


def test_repaired_tables(spark, tmp_path):
    folder = write_folder(
        spark, tmp_path / "t", stocks=[(1, "AAA")],
        stock_prices=[(1, 1, 20241202, 1.0, 1.0, 1.0, 1.0), (2, 1, 20241202, 2.0, 2.0, 2.0, 2.0), (3, 1, None, 1.0, 1.0, 1.0, 1.0),
                      (4, 1, None, 1.0, 1.0, 1.0, 1.0), (5, None, 20241202, 1.0, 1.0, 1.0, 1.0)],
        dividends=[(1, 1, None, 5), (2, 1, None, 5), (3, 1, None, 6), (4, 8, None, 5)],
        news=[(1, "u", "t"), (2, "u", "other"), (3, None, "t"), (4, None, "t")],
        sentiments=[(1, 1, 1, 0.5), (2, 2, 1, 0.5), (3, 9, 1, 0.5), (4, 2, 8, 0.5), (5, None, 1, 0.5)],
    )
    new = str(tmp_path / "new")
    assert {tuple(r) for r in jobs.repair_stored_tables(spark, folder, new).collect()} == {
        ("stock_prices", 2, "repeat"), ("stock_prices", 5, "orphan"), ("dividends", 2, "repeat"), ("dividends", 4, "orphan"),
        ("news", 2, "repeat"), ("sentiments", 2, "repeat"), ("sentiments", 3, "orphan"), ("sentiments", 4, "orphan"),
        ("sentiments", 5, "orphan")}
    assert jobs.repair_stored_tables(spark, new).count() == 0
    assert jobs.orphan_facts(spark, new).count() == jobs.duplicate_price_days(spark, new).count() == 0
