"""The text report and the chart datasets.

The report has five sections (average closes, dividend totals, insider counts,
sentiment, price extremes) framed by 50-character rules, one line per ticker in
each, tickers in code-point order. Lines are numbered with a distributed rank,
and written as ordered text parts whose concatenation is the report.

Outputs are versioned rather than deleted: each write goes to a new version
folder and readers take the newest complete one, so an output is replaced as a
whole and a reader never sees half of it. The report is also one text file,
``<name>.txt``, which each write replaces at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import key_to_date, number_text
from tickerlake.operators import analytics
from tickerlake.operators.ids import with_rank
from tickerlake.sources import fs
from tickerlake.sources.warehouse import Warehouse

RULE = "=" * 50
SECTION_TITLES = [
    "### Average Closing Prices ###",
    "### Total Dividends per Stock ###",
    "### Total Insider Transactions per Stock ###",
    "### Average Sentiment per Stock ###",
    "### Closing Price Trends Over Time ###",
]
TREND_NOTE = "This section shows the minimum and maximum prices, and trends for each stock."
FOOTER_TITLE = "End of Report"
HEADER_TITLE = "STOCK DATA ANALYSIS REPORT"


@dataclass
class StoredTables:
    stocks: DataFrame
    stock_prices: DataFrame
    dividends: DataFrame
    insider_transactions: DataFrame
    sentiments: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> "StoredTables":
        """Everything that loading runs and streams have committed to a warehouse."""
        return cls(*(warehouse.table(f.name) for f in fields(cls)))


@dataclass
class Sections:
    """The per-ticker results behind both the report and the bar charts."""
    close_stats: DataFrame
    total_dividends: DataFrame
    insider_counts: DataFrame
    avg_sentiment: DataFrame
    close_extremes: DataFrame

    @classmethod
    def compute(cls, t: StoredTables, reuse: bool = False) -> "Sections":
        """The five sections; both price sections come from one scan of the bars.
        With ``reuse``, the per-ticker results (one small row per ticker) are
        checkpointed once and shared by the report and the charts."""
        prices = analytics.price_summary(t.stocks, t.stock_prices)
        others = [
            analytics.total_dividends(t.stocks, t.dividends),
            analytics.insider_counts(t.stocks, t.insider_transactions),
            analytics.avg_sentiment(t.stocks, t.sentiments),
        ]
        if reuse:
            prices = prices.checkpoint()
            others = [f.checkpoint() for f in others]
        close_stats = prices.select("ticker", "avg_closing_price", "min_price", "max_price")
        close_extremes = prices.where(F.col("min_price").isNotNull()).select(
            "ticker", "min_price", "min_date", "max_price", "max_date"
        )
        return cls(close_stats, *others, close_extremes)


def _text(*parts) -> F.Column:
    return F.concat(*[p if isinstance(p, F.Column) else F.lit(p) for p in parts])


def format_report_lines(s: Sections) -> list[DataFrame]:
    """The per-ticker line of each section, as (ticker, line) frames in section order."""
    t = F.col("ticker")
    n = number_text
    return [
        s.close_stats.select(
            "ticker",
            _text(" - ", t, ": Avg=$", n(F.col("avg_closing_price")), ", Min=$", n(F.col("min_price")),
                  ", Max=$", n(F.col("max_price"))).alias("line"),
        ),
        s.total_dividends.select("ticker", _text(" - ", t, ": $", n(F.col("total_dividends"))).alias("line")),
        s.insider_counts.select(
            "ticker", _text(" - ", t, ": ", n(F.col("total_transactions")), " transactions").alias("line")
        ),
        s.avg_sentiment.select(
            "ticker", _text(" - ", t, ": Sentiment Score = ", n(F.col("avg_sentiment"))).alias("line")
        ),
        s.close_extremes.select(
            "ticker",
            _text(" - ", t, ": Min=$", n(F.col("min_price")), " on ", n(F.col("min_date")), ", Max=$",
                  n(F.col("max_price")), " on ", n(F.col("max_date"))).alias("line"),
        ),
    ]


def report_frame(spark: SparkSession, generated_at: dt.datetime) -> DataFrame:
    """The fixed lines (rules, titles, generated-on stamp, blank separators) as
    (section, slot, ticker, line); per-ticker lines go to slot 5 of sections 1 to 5."""
    fixed = [(0, 0, RULE), (0, 1, HEADER_TITLE), (0, 2, RULE),
             (0, 3, "Generated on: " + generated_at.strftime("%Y-%m-%d %H:%M:%S")), (0, 4, "")]
    for i, title in enumerate(SECTION_TITLES, start=1):
        fixed.append((i, 0, title))
        if i == len(SECTION_TITLES):
            fixed += [(i, 1, TREND_NOTE), (i, 2, "")]
        fixed.append((i, 9, ""))
    last = len(SECTION_TITLES) + 1
    fixed += [(last, 0, RULE), (last, 1, FOOTER_TITLE), (last, 2, RULE)]
    return spark.createDataFrame(
        [(sec, slot, None, line) for sec, slot, line in fixed], "section int, slot int, ticker string, line string"
    )


def report_lines(
    spark: SparkSession, sections: Sections, generated_at: dt.datetime, keep: DataFrame | None = None
) -> DataFrame:
    """The report as (line_no, line). ``keep`` (one ``ticker`` column) limits per-ticker lines."""
    frame = report_frame(spark, generated_at)
    per_ticker = []
    for i, lines in enumerate(format_report_lines(sections), start=1):
        if keep is not None:
            lines = lines.join(keep.select("ticker").distinct(), "ticker", "left_semi")
        per_ticker.append(lines.select(F.lit(i).alias("section"), F.lit(5).alias("slot"), "ticker", "line"))
    everything = reduce(DataFrame.unionByName, [frame] + per_ticker)
    numbered = with_rank(everything, ["section", "slot", "ticker"], "line_no")
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), "line")


# ----- charts -----------------------------------------------------------------------------------
def bar_chart_data(sections: Sections) -> DataFrame:
    """The four bar charts as (chart, ticker, value)."""
    charts = [
        sections.close_stats.select(F.lit("avg_closing_price").alias("chart"), "ticker",
                                    F.col("avg_closing_price").alias("value")),
        sections.total_dividends.select(F.lit("total_dividends").alias("chart"), "ticker",
                                        F.col("total_dividends").alias("value")),
        sections.insider_counts.select(F.lit("total_transactions").alias("chart"), "ticker",
                                       F.col("total_transactions").cast("double").alias("value")),
        sections.avg_sentiment.select(F.lit("avg_sentiment").alias("chart"), "ticker",
                                      F.col("avg_sentiment").alias("value")),
    ]
    return reduce(DataFrame.unionByName, charts)


def trend_chart_data(stocks: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Every stored close with its calendar date and seven-bar moving average."""
    return analytics.moving_average(stocks, stock_prices).select(
        "ticker", key_to_date(F.col("date")).alias("date"), "close", "7_day_avg"
    )


# ----- versioned outputs ------------------------------------------------------------------------
class OutputFolder:
    """Versioned outputs under ``root``: ``<name>/v<stamp>-<id>/``; the newest complete one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def current(self, name: str) -> str | None:
        folder = f"{self.root}/{name}"
        done = [n for n in fs.list_names(self.spark, folder) if fs.exists(self.spark, f"{folder}/{n}/_SUCCESS")]
        return f"{folder}/{done[-1]}" if done else None

    def write_text(self, name: str, lines: DataFrame) -> str:
        """Write ordered report lines as text parts in a new version, and as the file ``<name>.txt`` in place of the last one."""
        path = self.new_version(name)
        lines.orderBy("line_no").select("line").write.text(path)
        fs.publish_text(self.spark, path, self.text_file(name))
        return path

    def text_file(self, name: str) -> str:
        return f"{self.root}/{name}.txt"

    def write_table(self, name: str, rows: DataFrame) -> str:
        path = self.new_version(name)
        rows.write.parquet(path)
        return path


def write_report(out: OutputFolder, lines: DataFrame, name: str = "report") -> str:
    return out.write_text(name, lines)


def report_and_charts(
    spark: SparkSession, tables: StoredTables, out: OutputFolder, generated_at: dt.datetime
) -> DataFrame:
    """Write the report and the five chart datasets from one read of the stored tables.

    The per-ticker sections are computed once and checkpointed, then shared by the
    report and the bar charts. Returns the row count of each output.
    """
    sections = Sections.compute(tables, reuse=True)
    counts = {}
    lines = report_lines(spark, sections, generated_at).checkpoint()
    write_report(out, lines)
    counts["report"] = lines.count()
    bars = bar_chart_data(sections)
    for chart in ("avg_closing_price", "total_dividends", "total_transactions", "avg_sentiment"):
        rows = bars.where(F.col("chart") == chart).select("ticker", "value")
        path = out.write_table(chart, rows)
        counts[chart] = spark.read.parquet(path).count()
    trend_path = out.write_table("trend", trend_chart_data(tables.stocks, tables.stock_prices))
    counts["trend"] = spark.read.parquet(trend_path).count()
    order = ["report", "avg_closing_price", "total_dividends", "total_transactions", "avg_sentiment", "trend"]
    return spark.createDataFrame([(k, int(counts[k])) for k in order], "output string, n_rows bigint")
