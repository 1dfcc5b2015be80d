"""Faulty response bodies and numbers, made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import FETCH, json_response, write_folder
from tickerlake import schemas
from tickerlake.functions import failure_reason, records_of, records_of_one, to_cents
from tickerlake.functions.sentiment import article_sentiment
from tickerlake.operators import validation
from tickerlake.plans import jobs
from tickerlake.sources import feeds


@pytest.mark.parametrize("body, reason", [
    ('{"data": [], "data": []}', None),
    ('{"data": [{"a": 1}]} <html>', "unparseable"),
    ('{"data": [{"a": 1', "unparseable"),
    ("", "unparseable"),
    ("1, 2", "unparseable"),
    (None, "no_body"),
])
def test_failure_reason(spark, body, reason):
    row = spark.createDataFrame([(200, body)], "status int, body string").select(failure_reason(F.col("status"), F.col("body")).alias("r"))
    assert row.first().r == reason


def test_an_element_that_is_no_object_spares_the_others(spark):
    df = spark.createDataFrame([('{"data": [{"a": 1, "b": null}, 5, {"a": "x"}]}',)], "body string")
    records = df.select(records_of(F.col("body"), "data").alias("r")).first().r
    assert records == [{"a": "1", "b": None}, {"": "5"}, {"a": "x"}]


def test_only_plain_numbers_are_numbers(spark):
    texts = {"1.5": 150, " 2 ": 200, "-.5": -50, "1e1": 1000, "1.5d": None, "NaN": None, "Infinity": None, "": None, "0x1": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_cents(F.col("t")).alias("cents")).collect()
    assert {r.t: r.cents for r in rows} == texts


def test_a_score_of_nan_is_bad(spark):
    df = spark.createDataFrame([([{"sentiment_score": "NaN"}],), ([{"sentiment_score": "0.5"}],)], "e array<map<string,string>>")
    assert [r.s for r in df.select(article_sentiment(F.col("e")).alias("s")).collect()] == [None, 0.5]


@pytest.mark.parametrize("body", [
    '{"data": [{"a": 1, "b": null}, 5, {"a": "x"}]}', '{"data": [], "data": [{"a": 2}]}', '{"data": [{"a": 1}]} <html>', '{"data": [{"a": 1',
    '{"data": [{"a": 1}]}, {"data": [{"a": 2}]}', '{"data": {"a": 1}}', '{"data": [{"a": 1}], "more": tru}', '[{"data": [{"a": 1}]}]',
    '{"other": 1}', "5", "null", "", None,
])
def test_records_of_a_body_that_is_read_once(spark, body):
    df = spark.createDataFrame([(200, body)], "status int, body string")
    usable = failure_reason(F.col("status"), F.col("body")).isNull()
    row = df.select(F.when(usable, records_of(F.col("body"), "data")).alias("twice"), records_of_one(F.col("body"), "data").alias("once")).first()
    assert (row.once or []) == (row.twice or [])


def test_responses_that_landed_again_count_once_and_are_not_shuffled(spark):
    trade = {"filingDate": "2024-05-03", "transactionDate": "2024-05-01", "transactionPrice": 2.5, "share": 3, "change": -3}
    dividend = {"date": "2024-05-03", "dividend": 0.5}
    rows = {
        "insider_feed": [json_response("AAA", {"data": [trade, trade, {}]})] * 2 + [json_response("AAA", {"data": [trade]}, page=2)],
        "dividend_feed": [json_response("AAA", {"historical": [dividend, dividend, {}]})] * 3 + [json_response("BBB", None)] * 2,
    }
    insider, dividends = (spark.createDataFrame(rows[n], schemas.LANDED[n]) for n in rows)
    found = {
        feeds.read_insider_feed(insider): [0, 0, 1, 2], validation.valid_insider(insider): [0, 0, 1],
        feeds.read_dividend_feed(dividends): [0, 1, 2], validation.valid_dividends(dividends): [0, 1],
    }
    for frame, positions in found.items():
        assert sorted(r.pos for r in frame.collect()) == positions
        assert {r.fetched_at for r in frame.collect()} == {FETCH}
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "body" not in plan[: plan.index("Generate")]


def test_latest_fetch_status(spark, tmp_path):
    early = FETCH - dt.timedelta(days=1)
    one, two = {"historical": [{"date": "2024-05-03"}]}, {"historical": [{}, {}]}
    dividends = [
        json_response("AAA", one, fetched_at=early), json_response("AAA", two), json_response("AAA", two),  # landed twice
        json_response("BBB", two, fetched_at=early), json_response("BBB", two, status=500),
        json_response("CCC", one, page=2),  # its first page never landed
        json_response("DDD", {}), json_response("EEE", None), json_response("aaa", one),
    ]
    watched = ["AAA", "AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
    folder = write_folder(spark, tmp_path / "t", watchlist=[(t, i) for i, t in enumerate(watched)], dividend_feed=dividends)
    rows = jobs.latest_fetch_status(spark, folder).where("feed = 'dividends'").selectExpr(
        "ticker", "date_diff(last_fetched_at, date'2024-12-31')", "failed", "n_records").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("AAA", 0, False, 2), ("BBB", 0, True, 0), ("CCC", 0, True, 0), ("DDD", 0, False, 0), ("EEE", 0, True, 0),
        ("FFF", None, None, None)]


def test_latest_fetch_status_of_each_feed(spark, tmp_path):
    """Fetches in any language count, and each feed has its own latest one."""
    early = FETCH - dt.timedelta(days=1)
    news = [json_response("AAA", {"data": [{}]}, language="en", fetched_at=early),
            json_response("AAA", {"data": [{}, {}, {}]}, language="de"), json_response("AAA", {"data": [{}]}, page=2, language="de")]
    folder = write_folder(spark, tmp_path / "t", watchlist=[("AAA", 1)], news_feed=news,
                          insider_feed=[json_response("AAA", {"data": [{}, {}]}, fetched_at=early)])
    rows = jobs.latest_fetch_status(spark, folder).selectExpr(
        "feed", "date_diff(last_fetched_at, date'2024-12-31')", "failed", "n_records").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("dividends", None, None, None), ("insider", -1, False, 2), ("news", 0, False, 3)]
