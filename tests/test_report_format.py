"""The text report renders exactly: invented tickers and prices, with the lines worked out by hand."""

import datetime as dt

import pytest

from tickerlake.plans import report

EXPECTED = """==================================================
STOCK DATA ANALYSIS REPORT
==================================================
Generated on: 2023-07-03 08:05:09

### Average Closing Prices ###
 - AVN: Avg=$12.25, Min=$10.5, Max=$14.25
 - BLT: Avg=$109.96, Min=$99.125, Max=$120.75
 - CRX: Avg=$4.0, Min=$3.0, Max=$5.0
 - DLO: Avg=$270.25, Min=$250.5, Max=$300.25

### Total Dividends per Stock ###
 - AVN: $2.5
 - BLT: $12.34
 - CRX: $0.0
 - DLO: $0.4

### Total Insider Transactions per Stock ###
 - AVN: 3 transactions
 - BLT: 12 transactions
 - CRX: 1 transactions
 - DLO: 7 transactions

### Average Sentiment per Stock ###
 - AVN: Sentiment Score = 0.25
 - BLT: Sentiment Score = -0.5
 - CRX: Sentiment Score = 0.0
 - DLO: Sentiment Score = 1.0

### Closing Price Trends Over Time ###
This section shows the minimum and maximum prices, and trends for each stock.

 - AVN: Min=$10.5 on 20230301, Max=$14.25 on 20230405
 - BLT: Min=$99.125 on 20230302, Max=$120.75 on 20230102
 - CRX: Min=$3.0 on 20230412, Max=$5.0 on 20230413
 - DLO: Min=$250.5 on 20230118, Max=$300.25 on 20230601

==================================================
End of Report
==================================================""".split("\n")

# (ticker, (min close, date), (max close, date), filler close on 20230315, dividend cents, insider rows, sentiment)
TICKERS = [
    ("AVN", (10.5, 20230301), (14.25, 20230405), 12.0, 250, 3, 0.25),
    ("BLT", (99.125, 20230302), (120.75, 20230102), 110.0, 1234, 12, -0.5),
    ("CRX", (3.0, 20230412), (5.0, 20230413), 4.0, None, 1, 0.0),
    ("DLO", (250.5, 20230118), (300.25, 20230601), 260.0, 40, 7, 1.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    stocks, prices, dividends, insider, sentiments = [], [], [], [], []
    for i, (ticker, lo, hi, filler, cents, n_insider, score) in enumerate(TICKERS, start=1):
        stocks.append((i, ticker))
        for close, day in (lo, hi, (filler, 20230315)):
            prices.append((len(prices) + 1, i, day, close, close, close, close))
        if cents is not None:
            dividends.append((i, i, 20230315, cents))
        insider += [(len(insider) + k + 1, i, 20230315, 20230315, 100, 1, 1) for k in range(n_insider)]
        sentiments.append((i, i, i, score))
    return report.StoredTables(
        spark.createDataFrame(stocks, "stock_id bigint, ticker string"),
        spark.createDataFrame(prices, "price_id bigint, stock_id bigint, date int, open double, close double, "
                                      "high double, low double"),
        spark.createDataFrame(dividends, "dividend_id bigint, stock_id bigint, date int, dividend bigint"),
        spark.createDataFrame(insider, "transaction_id bigint, stock_id bigint, filing_date int, "
                                       "transaction_date int, transaction_price bigint, share bigint, change bigint"),
        spark.createDataFrame(sentiments, "sentiment_id bigint, news_id bigint, stock_id bigint, sentiment double"),
    )


def test_report_lines(spark, tables):
    lines = report.report_lines(spark, report.Sections.compute(tables), dt.datetime(2023, 7, 3, 8, 5, 9))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 41))
    assert got == EXPECTED


def test_written_report_and_charts(spark, tables, tmp_path):
    out = report.OutputFolder(spark, str(tmp_path / "out"))
    counts = {r.output: r.n_rows for r in report.report_and_charts(
        spark, tables, out, dt.datetime(2023, 7, 3, 8, 5, 9)).collect()}
    assert counts == {"report": 40, "avg_closing_price": 4, "total_dividends": 4, "total_transactions": 4,
                      "avg_sentiment": 4, "trend": 12}
    parts = sorted((tmp_path / "out" / "report").glob("v*/part-*"))
    text = "".join(p.read_text() for p in parts)
    assert text.split("\n")[:40] == EXPECTED


def test_watchlist_report_keeps_frame(spark, tables):
    keep = spark.createDataFrame([("CRX",), ("crx",)], "ticker string")
    lines = report.report_lines(spark, report.Sections.compute(tables), dt.datetime(2023, 7, 3, 8, 5, 9), keep)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == [line for line in EXPECTED if not line.startswith(" - ") or line.startswith(" - CRX")]
