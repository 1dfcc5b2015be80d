"""Daily runs: load what has landed into one lasting warehouse, then report on all that it holds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators import analytics, loading
from tickerlake.plans import ingest, report
from tickerlake.sources.warehouse import Warehouse

REPORT_TIME = dt.time(18)


def _report(warehouse: Warehouse, out: report.OutputFolder, generated_at: dt.datetime) -> DataFrame:
    """Write the report and charts of the stored tables as they are now; returns one overview row per ticker."""
    t = report.StoredTables.of(warehouse)
    report.report_and_charts(warehouse.spark, t, out, generated_at)
    return analytics.ticker_overview(t.stocks, t.stock_prices, t.dividends, t.insider_transactions, t.sentiments)


def load_and_report(
    warehouse: Warehouse,
    inputs: ingest.LandedInputs,
    out: report.OutputFolder,
    max_rows: int | None = ingest.DEFAULT_MAX_ROWS,
    as_of: dt.date = loading.DEFAULT_AS_OF,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """One load of every feed, then the report over earlier and new rows together."""
    ingest.ingest_all(warehouse, inputs, max_rows, as_of)
    return _report(warehouse, out, generated_at or dt.datetime.combine(as_of, REPORT_TIME))


def _landed_between(inputs: ingest.LandedInputs, after: dt.date | None, until: dt.date) -> ingest.LandedInputs:
    """The feed rows fetched after one UTC date, if there is one, and up to another."""
    seen = F.col("fetched_at") < F.lit(until + dt.timedelta(1)).cast("timestamp")
    if after is not None:
        seen &= F.col("fetched_at") >= F.lit(after + dt.timedelta(1)).cast("timestamp")
    feeds = {f.name: getattr(inputs, f.name) for f in fields(inputs)}
    return ingest.LandedInputs(**{name: rows if name == "watchlist" else rows.where(seen) for name, rows in feeds.items()})


def report_history(
    warehouse: Warehouse,
    inputs: ingest.LandedInputs,
    out: report.OutputFolder,
    run_dates: Iterable[dt.date],
    max_rows: int | None = ingest.DEFAULT_MAX_ROWS,
) -> DataFrame:
    """A load and a report for each date, oldest first; returns what each report showed, one row per run and ticker.

    A run sees what was fetched since the run before it. The date of a run is committed with its rows, and its overview
    is kept in the warehouse. So a history can be stopped and taken up again, and further dates added later: runs
    that are done are not repeated. Dates before the last run's are an error, as that run's rows are stored already.
    """
    spark, run_dates = warehouse.spark, sorted(set(run_dates))
    dated = warehouse.outputs("run_date")
    done = {r.run_date for r in spark.read.parquet(*dated).collect()} if dated else set()
    last = max(done, default=None)
    for date in run_dates:
        if date not in done:
            if last is not None and date < last:
                raise ValueError(f"a run for {date} cannot follow the one for {last}")
            run = ingest.LoadingRun(warehouse, _landed_between(inputs, last, date), max_rows, date)
            warehouse.stage_output(run.batch_id, "run_date", lambda: spark.createDataFrame([(date,)], "run_date date"))
            run.run()
            last = date
        batch_id = warehouse.reserve_batch(f"overview-{date}")
        if batch_id is not None:
            overview = _report(warehouse, out, dt.datetime.combine(date, REPORT_TIME))
            warehouse.stage_output(batch_id, "overview", lambda: overview.select(F.lit(date).alias("run_date"), "*"))
            warehouse.commit(batch_id, {})
    kept = spark.read.parquet(*warehouse.outputs("overview")) if run_dates else spark.createDataFrame([], "run_date date, ticker string")
    return kept.where(F.col("run_date").isin(run_dates))
