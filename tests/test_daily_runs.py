"""Runs on several days add up in one warehouse, and each replaces the report. All payloads are made up."""

import datetime as dt

import pytest
from builders import article, bar, json_response, write_folder

from tickerlake.plans import daily, ingest, jobs, report
from tickerlake.sources.warehouse import Warehouse

DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 8), dt.date(2024, 3, 15)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    fetches = [dt.datetime(d.year, d.month, d.day, 22) for d in DAYS]
    return write_folder(
        spark, tmp_path_factory.mktemp("tables"), watchlist=[("AAA", 1), ("BBB", 2)],
        price_feed=[bar("AAA", dt.date(2024, 2, 20 + i), 10.0 + i, fetched_at=f) for i, f in enumerate(fetches)],
        dividend_feed=[json_response("AAA", {"historical": [{"date": "2024-01-02", "dividend": 0.5}]}, fetched_at=f) for f in fetches[:2]],
        news_feed=[
            json_response("AAA", {"data": [article("u1", 0.5)]}, language="en", fetched_at=fetches[0]),
            json_response("AAA", {"data": [article("u2", -0.1)]}, language="de", fetched_at=fetches[1]),
        ])


def _rows(frame):
    return sorted((r.run_date, r.ticker, r.n_bars, r.max_price, r.total_dividends, r.avg_sentiment) for r in frame.collect())


def test_a_history_can_be_taken_up_again(spark, folder, tmp_path):
    places = {"warehouse_folder": str(tmp_path / "wh"), "report_folder": str(tmp_path / "reports")}
    first = jobs.report_history(spark, folder, run_dates=DAYS[:1], **places)
    assert _rows(first) == [(DAYS[0], "AAA", 1, 10.0, 0.5, 0.5), (DAYS[0], "BBB", 0, None, 0.0, None)]
    text = (tmp_path / "reports" / "report.txt").read_text()
    assert "Generated on: 2024-03-01 18:00:00" in text and " - AAA: Avg=$10.0," in text
    rest = _rows(jobs.report_history(spark, folder, run_dates=DAYS[:2], **places))
    assert [r[2:5] for r in rest if r[1] == "AAA"] == [(1, 10.0, 0.5), (2, 11.0, 1.0)]
    text = (tmp_path / "reports" / "report.txt").read_text()
    assert "Generated on: 2024-03-08 18:00:00" in text and " - AAA: Avg=$10.5, Min=$10.0, Max=$11.0" in text
    assert text.splitlines()[-1] == "=" * 50 and len(list((tmp_path / "reports").glob("*.tmp*"))) == 0
    assert _rows(jobs.report_history(spark, folder, run_dates=DAYS[:2])) == rest
    with pytest.raises(ValueError, match="cannot follow"):
        jobs.report_history(spark, folder, run_dates=[dt.date(2024, 3, 4)], **places)


def test_a_daily_load_adds_to_the_day_before(spark, folder, tmp_path):
    wh, out = Warehouse(spark, str(tmp_path / "wh"), snapshot=folder), report.OutputFolder(spark, str(tmp_path / "reports"))
    inputs = ingest.LandedInputs.read(spark, folder)
    runs = [daily.load_and_report(wh, inputs, out, as_of=DAYS[-1]).collect() for _ in range(2)]
    # The newest response of each feed is read: one bar that is stored once, and a dividend that repeats with each load.
    assert [[(r.ticker, r.n_bars, r.total_dividends, r.avg_sentiment) for r in sorted(run)] for run in runs] == [
        [("AAA", 1, 0.5, 0.5), ("BBB", 0, 0.0, None)], [("AAA", 1, 1.0, 0.5), ("BBB", 0, 0.0, None)]]


def test_news_come_from_the_latest_english_fetch(spark, folder):
    assert [r.url for r in jobs.ingest_news(spark, folder).collect()] == ["u1"]
    # The steps before a load look at the latest fetch in any language, which has no English page.
    assert jobs.claim_articles(spark, folder).count() == 0


def test_a_run_reads_its_responses_without_shuffling_the_feed(spark, folder):
    inputs = ingest.LandedInputs.read(spark, folder)
    plan = jobs.loading.batch_responses(inputs.price_feed, inputs.watchlist)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "PushedFilters: [IsNotNull(fetched_at), GreaterThanOrEqual" in plan
