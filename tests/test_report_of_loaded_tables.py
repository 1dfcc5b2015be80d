"""From landed payloads to the written report; the payloads are made up for the test."""

import datetime as dt

import pytest
from builders import bar, json_response, write_folder
from pyspark.errors import AnalysisException

from tickerlake.plans import ingest, jobs, report
from tickerlake.sources.warehouse import Warehouse


def test_report_of_what_was_loaded(spark, tmp_path):
    trade = {"filingDate": "2024-12-05", "transactionDate": "2024-12-04", "transactionPrice": 3.5, "share": 10, "change": -2}
    folder = write_folder(
        spark, tmp_path / "landed", watchlist=[("AAA", 1)],
        price_feed=[bar("AAA", dt.date(2024, 12, 2), 10.0), bar("AAA", dt.date(2024, 12, 3), 12.5)],
        dividend_feed=[json_response("AAA", {"historical": [{"date": "2024-01-02", "dividend": 0.5}]})],
        insider_feed=[json_response("AAA", {"data": [trade, trade]})],
        news_feed=[json_response("AAA", {"data": [{"url": "u1", "entities": [{"sentiment_score": 0.25}]}]}, language="en")],
    )
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    ingest.ingest_all(wh, ingest.LandedInputs.read(spark, folder))
    out = report.OutputFolder(spark, str(tmp_path / "reports"))
    report.report_and_charts(spark, report.StoredTables.of(wh), out, dt.datetime(2025, 1, 1))
    written = [r.value for r in spark.read.text(out.current("report")).collect()]
    assert sorted(line for line in written if line.startswith(" - ")) == sorted([
        " - AAA: Avg=$11.25, Min=$10.0, Max=$12.5",
        " - AAA: $0.5",
        " - AAA: 2 transactions",
        " - AAA: Sentiment Score = 0.25",
        " - AAA: Min=$10.0 on 20241202, Max=$12.5 on 20241203",
    ])


def test_a_folder_without_tables_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.close_stats(spark, str(tmp_path))


def test_created_tables_report_the_schemas_that_they_carry(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "tables")
    rows = jobs.create_tables(spark, folder).where("table_name = 'news'").orderBy("position").collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows] == [
        (1, "news_id", "bigint"), (2, "url", "string"), (3, "title", "string")]
