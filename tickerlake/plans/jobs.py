"""Entry points taking ``(spark, folder)``.

``folder`` holds the landed inputs (``watchlist``, ``price_feed``,
``dividend_feed``, ``insider_feed``, ``news_feed``) and the stored tables as
``<name>.parquet``. Read-only jobs read them in place. Jobs that write treat
the stored tables there as a read-only snapshot and append into a new
warehouse folder under the session's shared checkpoint folder, so the input
folder is never changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import analytics, approx, articles, history, loading, quality, rebuild, repair, signals, validation
from tickerlake.plans import daily, ingest, report
from tickerlake.session import apply_job_conf, scratch_folder
from tickerlake.sources import feeds
from tickerlake.sources.landed import read_landed, read_parquet, table_path
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming import loaders, ordered

DEFAULT_GENERATED_AT = dt.datetime(2024, 12, 31, 18, 0, 0)


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder; it is an error if the folder lacks it."""
    return read_parquet(spark, table_path(folder, name), schemas.STORED[name])


def _landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_landed(spark, folder, name)


def _tables(spark: SparkSession, folder: str) -> report.StoredTables:
    return report.StoredTables(*(_stored(spark, folder, n) for n in
                                 ("stocks", "stock_prices", "dividends", "insider_transactions", "sentiments")))


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    apply_job_conf(spark)
    return Warehouse(spark, scratch_folder(spark, "warehouse"), snapshot=folder)


def _run(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS, as_of=loading.DEFAULT_AS_OF):
    return ingest.LoadingRun(_warehouse(spark, folder), ingest.LandedInputs.read(spark, folder), max_rows, as_of)


def _latest_articles_run(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> ingest.LoadingRun:
    """A run that sees each symbol's latest news fetch only, so one in another language leaves no articles."""
    inputs = ingest.LandedInputs.read(spark, folder)
    latest = loading.batch_responses(inputs.news_feed, inputs.watchlist)
    return ingest.LoadingRun(_warehouse(spark, folder), replace(inputs, news_feed=latest), max_rows)


# ----- stored-table analytics ---------------------------------------------------------------------
def close_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.close_stats(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def dividend_yield(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dividend_yield(*(_stored(spark, folder, n) for n in ("stocks", "stock_prices", "dividends")))


def total_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.total_dividends(_stored(spark, folder, "stocks"), _stored(spark, folder, "dividends"))


def insider_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.insider_counts(_stored(spark, folder, "stocks"), _stored(spark, folder, "insider_transactions"))


def avg_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_sentiment(_stored(spark, folder, "stocks"), _stored(spark, folder, "sentiments"))


def close_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.close_extremes(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distinct_tickers(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.moving_average(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def price_returns(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_returns(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def price_return_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_return_extremes(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def insider_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.insider_activity(_stored(spark, folder, "stocks"), _stored(spark, folder, "insider_transactions"))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_trend(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def stocks_with_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stocks_with_dividends(_stored(spark, folder, "stocks"), _stored(spark, folder, "dividends"))


def select_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.select_tickers(
        _landed(spark, folder, "watchlist"), _stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices")
    )


def ticker_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analytics.ticker_overview(t.stocks, t.stock_prices, t.dividends, t.insider_transactions, t.sentiments)


def ticker_articles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ticker_articles(
        _stored(spark, folder, "stocks"), _stored(spark, folder, "news"), _stored(spark, folder, "sentiments")
    )


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_facts(*(_stored(spark, folder, n) for n in schemas.STORED))


def duplicate_price_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_price_days(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def stale_tickers(spark: SparkSession, folder: str, min_days: int = 5) -> DataFrame:
    apply_job_conf(spark)
    return quality.stale_tickers(
        _landed(spark, folder, "watchlist"), _stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"),
        min_days,
    )


def repeated_dividend_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_dividend_rows(_stored(spark, folder, "stocks"), _stored(spark, folder, "dividends"))


DEFAULT_STATEMENT = """
SELECT news.title, sentiments.sentiment
FROM news JOIN sentiments USING (news_id)
WHERE sentiments.sentiment < 0
"""


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Run a Spark SQL statement with the stored tables registered as views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def sql_query(spark: SparkSession, folder: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    return run_sql(spark, {n: _stored(spark, folder, n) for n in schemas.STORED}, statement)


# ----- feed readers and checks --------------------------------------------------------------------
def read_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_price_feed(_landed(spark, folder, "price_feed"))


def read_dividend_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_dividend_feed(_landed(spark, folder, "dividend_feed"))


def read_insider_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_insider_feed(_landed(spark, folder, "insider_feed"))


def read_news_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_news_feed(_landed(spark, folder, "news_feed"))


def valid_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_dividends(_landed(spark, folder, "dividend_feed"))


def valid_insider(spark: SparkSession, folder: str) -> DataFrame:
    return validation.valid_insider(_landed(spark, folder, "insider_feed"))


def article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return validation.article_sentiment(_landed(spark, folder, "news_feed"))


def _json_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [_landed(spark, folder, n) for n in ("dividend_feed", "insider_feed", "news_feed")]


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of dropped records; also written as a table in a new output folder."""
    dividends, insider, news = _json_feeds(spark, folder)
    rejects = validation.feed_rejects(dividends, insider, feeds.news_pages(news))
    path = scratch_folder(spark, "rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def failed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return validation.failed_payloads(*_json_feeds(spark, folder))


def price_lookback(spark: SparkSession, folder: str, as_of: dt.date = loading.DEFAULT_AS_OF) -> DataFrame:
    return loading.price_lookback(read_price_feed(spark, folder), as_of)


def resolve_stock_id(spark: SparkSession, folder: str) -> DataFrame:
    return loading.resolve_stock_id(
        _stored(spark, folder, "stocks"),
        *(_landed(spark, folder, n) for n in ("price_feed", "dividend_feed", "insider_feed", "news_feed")),
    )


def unregistered_symbols(spark: SparkSession, folder: str) -> DataFrame:
    named = {n: _landed(spark, folder, n) for n in ("price_feed", "dividend_feed", "insider_feed", "news_feed")}
    return loading.unregistered_symbols(_stored(spark, folder, "stocks"), _landed(spark, folder, "watchlist"), named)


def watchlist_entries(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return loading.watchlist_entries(_landed(spark, folder, "watchlist"), _stored(spark, folder, "stocks"))


def new_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    bars = read_price_feed(spark, folder)
    return loading.new_price_bars(bars, _stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices")).select(
        "symbol", "ts", "day", "open", "close", "high", "low", "fetched_at"
    )


def new_articles(spark: SparkSession, folder: str) -> DataFrame:
    articles = read_news_feed(spark, folder)
    return loading.new_articles(articles, _stored(spark, folder, "news")).select(
        "symbol", "fetched_at", "page", "pos", "url", "title"
    )


def shared_article_urls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_article_urls(_landed(spark, folder, "news_feed"))


def revised_bars(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revised_bars(_landed(spark, folder, "price_feed"))


def latest_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    named = {name: (_landed(spark, folder, table), key) for name, (table, key) in schemas.JSON_FEEDS.items()}
    return quality.latest_fetch_status(_landed(spark, folder, "watchlist"), named)


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    named = {
        "prices": _landed(spark, folder, "price_feed"),
        "dividends": _landed(spark, folder, "dividend_feed"),
        "insider": _landed(spark, folder, "insider_feed"),
        "news": _landed(spark, folder, "news_feed"),
    }
    return approx.approx_distinct_tickers(named)


def approx_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_article_counts(_landed(spark, folder, "news_feed"))


def first_n_per_ticker(spark: SparkSession, folder: str, n: int | None = ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    return loading.first_n_per_ticker(valid_dividends(spark, folder), valid_insider(spark, folder), n)


# ----- batch steps ----------------------------------------------------------------------------------
def dedup_articles(spark: SparkSession, folder: str) -> DataFrame:
    run = _latest_articles_run(spark, folder)
    articles = run.news_articles.where(~F.col("known"))
    return loading.first_per_url(articles, [], ["ticker_ord", "page", "pos"]).select(
        "ticker", "ticker_ord", "page", "pos", "url", "title"
    )


def claim_articles(spark: SparkSession, folder: str, max_rows: int | None = ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    run = _latest_articles_run(spark, folder, max_rows)
    return run.news_claims.select("ticker", F.col("rank").cast("int").alias("rank"), "page", "pos", "url", "title")


def link_sentiments(spark: SparkSession, folder: str, max_rows: int | None = ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    """Claimed articles paired with new news and sentiment ids; tickers not in stocks get a null id."""
    run = _latest_articles_run(spark, folder, max_rows)
    rows = loading.link_sentiments(
        run.news_claims, _stored(spark, folder, "stocks"), run.max_ids["news"], run.max_ids["sentiments"])
    return rows.select("news_id", "sentiment_id", "ticker", "stock_id", "url", "title", "sentiment")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder, max_rows=None)
    return run.price_rows.select("price_id", "ticker", "ts", "fetched_at")


# ----- loading runs ---------------------------------------------------------------------------------
def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    wh.create_tables()
    rows = [
        (name, pos, field.name, field.dataType.simpleString())
        for name in schemas.STORED
        for pos, field in enumerate(wh.found_schema(name).fields, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def register_tickers(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    run.stage_table("stocks")
    run.wh.commit(run.batch_id, dict(run.paths))
    return run.new_stocks.select("stock_id", "ticker")


def _commit_tables(run: ingest.LoadingRun, tables: list[str], outputs: tuple[str, ...] = ()) -> None:
    """Stage the given tables (stocks first) and side outputs, then commit them together."""
    for table in ["stocks"] + tables:
        run.stage_table(table)
    feeds_of = {"dividends": ("dividends",), "insider_transactions": ("insider",), "news": ("news",)}
    which = tuple(f for table in tables for f in feeds_of.get(table, ()))
    makers = {"rejects": lambda: run.rejects(which), "failed_payloads": run.failed_payloads}
    for name in outputs:
        run.wh.stage_output(run.batch_id, name, makers[name])
    run.wh.commit(run.batch_id, dict(run.paths))


def ingest_prices(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS, as_of=loading.DEFAULT_AS_OF):
    run = _run(spark, folder, max_rows, as_of)
    _commit_tables(run, ["stock_prices"])
    return run.price_rows.select("price_id", "stock_id", "ticker", "date", "open", "close", "high", "low")


def ingest_dividends(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    run = _run(spark, folder, max_rows)
    _commit_tables(run, ["dividends"], ("rejects",))
    return run.dividend_rows.select("dividend_id", "stock_id", "ticker", "date", "dividend")


def ingest_insider(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    run = _run(spark, folder, max_rows)
    _commit_tables(run, ["insider_transactions"], ("rejects",))
    return run.insider_rows.select(
        "transaction_id", "stock_id", "ticker", "filing_date", "transaction_date", "transaction_price", "share", "change"
    )


def ingest_news(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    run = _run(spark, folder, max_rows)
    _commit_tables(run, ["news", "sentiments"], ("rejects", "failed_payloads"))
    return run.news_rows.select("news_id", "sentiment_id", "stock_id", "ticker", "url", "title", "sentiment")


def ingest_all(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS, as_of=loading.DEFAULT_AS_OF):
    return _run(spark, folder, max_rows, as_of).run()


def ingest_counts(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    run = _run(spark, folder, max_rows)
    run.run()
    return spark.read.parquet(*run.wh.outputs("load_counts"))


def backfill_prices(spark: SparkSession, folder: str, max_rows: int = ingest.DEFAULT_MAX_ROWS,
                    as_of=loading.DEFAULT_AS_OF) -> DataFrame:
    return ingest.backfill_prices(_warehouse(spark, folder), ingest.LandedInputs.read(spark, folder), max_rows, as_of)


# ----- reports ---------------------------------------------------------------------------------------
def _outputs(spark: SparkSession) -> report.OutputFolder:
    apply_job_conf(spark)
    return report.OutputFolder(spark, scratch_folder(spark, "reports"))


def summary_report(spark: SparkSession, folder: str, generated_at: dt.datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    out = _outputs(spark)
    lines = report.report_lines(spark, report.Sections.compute(_tables(spark, folder), reuse=True), generated_at)
    report.write_report(out, lines)
    return lines


def watchlist_report(spark: SparkSession, folder: str, generated_at: dt.datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    out = _outputs(spark)
    keep = _landed(spark, folder, "watchlist").select("ticker")
    lines = report.report_lines(spark, report.Sections.compute(_tables(spark, folder)), generated_at, keep)
    report.write_report(out, lines, "watchlist_report")
    return lines


def bar_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    return report.bar_chart_data(report.Sections.compute(_tables(spark, folder)))


def trend_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    return report.trend_chart_data(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"))


def report_and_charts(spark: SparkSession, folder: str, generated_at: dt.datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    out = _outputs(spark)
    return report.report_and_charts(spark, _tables(spark, folder), out, generated_at)


def _lasting(spark: SparkSession, folder: str, warehouse_folder: str | None, report_folder: str | None):
    """The warehouse that a daily run adds to and the folder of its reports; new scratch folders unless given."""
    wh = Warehouse(spark, warehouse_folder, snapshot=folder) if warehouse_folder else _warehouse(spark, folder)
    return wh, report.OutputFolder(spark, report_folder) if report_folder else _outputs(spark)


def load_and_report(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS, as_of=loading.DEFAULT_AS_OF,
                    generated_at: dt.datetime = DEFAULT_GENERATED_AT, report_folder: str | None = None,
                    warehouse_folder: str | None = None) -> DataFrame:
    """The daily run: load every feed, then write the report and charts of what is stored now.

    Runs with the same ``warehouse_folder`` add to each other's rows. The report replaces
    ``<report_folder>/report.txt``. Returns one overview row per ticker.
    """
    apply_job_conf(spark)
    wh, out = _lasting(spark, folder, warehouse_folder, report_folder)
    return daily.load_and_report(wh, ingest.LandedInputs.read(spark, folder), out, max_rows, as_of, generated_at)


QUARTERS_2024 = (dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31))


def report_history(spark: SparkSession, folder: str, run_dates: tuple[dt.date, ...] = QUARTERS_2024,
                   max_rows=ingest.DEFAULT_MAX_ROWS, report_folder: str | None = None,
                   warehouse_folder: str | None = None) -> DataFrame:
    """Daily runs on several dates into the same tables, each with what had landed by then; one overview per run."""
    apply_job_conf(spark)
    wh, out = _lasting(spark, folder, warehouse_folder, report_folder)
    return daily.report_history(wh, ingest.LandedInputs.read(spark, folder), out, run_dates, max_rows)


# ----- news about companies ---------------------------------------------------------------------------
def mention_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return articles.mention_sentiment(_landed(spark, folder, "news_feed"))


def unscored_articles(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return articles.unscored_articles(_landed(spark, folder, "news_feed"))


def news_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return articles.news_price_reaction(
        _stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"), _landed(spark, folder, "news_feed")
    )


def monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    stored = [_stored(spark, folder, n) for n in ("stocks", "stock_prices", "dividends", "insider_transactions")]
    return articles.monthly_panel(*stored, _landed(spark, folder, "news_feed"))


def signal_strength(spark: SparkSession, folder: str) -> DataFrame:
    """How well each month's return, insider trades and news foretold the next month's return."""
    return signals.signal_strength(monthly_panel(spark, folder))


# ----- price histories side by side ---------------------------------------------------------------------
def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return history.price_gaps(
        _stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"), _landed(spark, folder, "price_feed")
    )


def correlated_tickers(spark: SparkSession, folder: str, k: int = 5, min_days: int = 60) -> DataFrame:
    apply_job_conf(spark)
    return history.correlated_tickers(_stored(spark, folder, "stocks"), _stored(spark, folder, "stock_prices"), k, min_days)


# ----- corrections of stored tables --------------------------------------------------------------------
def refresh_prices(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Correct stored bars with the newest landed values; returns the bars that changed.

    The whole corrected table is written to ``<target>/stock_prices.parquet`` (a new scratch
    folder by default); the given one stays as it is.
    """
    apply_job_conf(spark)
    target = target or scratch_folder(spark, "refreshed")
    prices = _stored(spark, folder, "stock_prices")
    changes = scratch_folder(spark, "changed-bars")
    repair.refreshed_bars(_stored(spark, folder, "stocks"), _landed(spark, folder, "price_feed"), prices).write.parquet(changes)
    changed = spark.read.parquet(changes)
    repair.with_refreshed(prices, changed).write.parquet(table_path(target, "stock_prices"))
    return changed


def repair_stored_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Remove repeats and orphans from the stored tables; returns the rows removed.

    All six tables are written to ``target`` (a new scratch folder by default), which every job
    can then read as its folder of stored tables; the given ones stay as they are.
    """
    apply_job_conf(spark)
    target = target or scratch_folder(spark, "repaired")
    tables = {name: _stored(spark, folder, name) for name in schemas.STORED}
    listed = scratch_folder(spark, "removed-rows")
    repair.rows_to_remove(tables).write.parquet(listed)
    removed = spark.read.parquet(listed)
    for name, rows in tables.items():
        repair.without_rows(rows, name, removed).write.parquet(table_path(target, name))
    return removed


def merge_tickers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge stocks whose tickers differ only in case or outer blanks; returns the stocks rows that change.

    All six tables are written to ``target`` (a new scratch folder by default); the given ones stay as they are.
    """
    apply_job_conf(spark)
    target = target or scratch_folder(spark, "merged")
    tables = {name: _stored(spark, folder, name) for name in schemas.STORED}
    merged = repair.merged_stocks(tables["stocks"])
    listed = scratch_folder(spark, "merged-stocks")
    repair.merge_changes(merged, {name: tables[name] for name in repair.FACTS}).write.parquet(listed)
    changes = spark.read.parquet(listed)
    for name in repair.FACTS:
        repair.with_merged_stocks(tables[name], changes).write.parquet(table_path(target, name))
    tables["news"].write.parquet(table_path(target, "news"))
    merged.where("stock_id = kept_stock_id").select("stock_id", F.col("new_ticker").alias("ticker")).write.parquet(
        table_path(target, "stocks")
    )
    return changes


def rebuild_from_feeds(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build all stored tables anew from everything that landed for watched tickers; one overview row per ticker.

    ``target`` (a new scratch folder by default) gets the six tables, ``rejected_records`` and ``failed_payloads``.
    """
    apply_job_conf(spark)
    target = target or scratch_folder(spark, "rebuilt")
    inputs = ingest.LandedInputs.read(spark, folder)
    watchlist = inputs.watchlist
    dividend_feed, insider_feed, news_feed = (
        feeds.watched(feed, watchlist) for feed in (inputs.dividend_feed, inputs.insider_feed, inputs.news_feed)
    )

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(table_path(target, name))
        return spark.read.schema(rows.schema).parquet(table_path(target, name))

    stocks = write("stocks", rebuild.stocks(watchlist))
    write("stock_prices", rebuild.stock_prices(stocks, inputs.price_feed))
    write("dividends", rebuild.dividends(stocks, dividend_feed))
    write("insider_transactions", rebuild.insider_transactions(stocks, insider_feed))
    articles_found = rebuild.scored_news(stocks, watchlist, news_feed).checkpoint()
    for name in ("news", "sentiments"):
        write(name, articles_found.select(*schemas.STORED[name].names))
    write("rejected_records", validation.feed_rejects(dividend_feed, insider_feed, feeds.news_pages(news_feed)))
    write("failed_payloads", validation.failed_payloads(dividend_feed, insider_feed, news_feed))
    return ticker_overview(spark, target)


# ----- streams ---------------------------------------------------------------------------------------
def _feed_stream(spark: SparkSession, folder: str, max_rows: int | None, *feeds: str) -> ordered.FeedStream:
    """A stream over the given feeds that has loaded everything landed in the folder."""
    stream = ordered.FeedStream(_warehouse(spark, folder), _landed(spark, folder, "watchlist"), max_rows, feeds)
    stream.run(folder, scratch_folder(spark, "stream"))
    return stream


def _appended(spark: SparkSession, folder: str, max_rows: int | None, feed: str, schema: str) -> DataFrame:
    rows = _feed_stream(spark, folder, max_rows, feed).appended(feed)
    return rows if rows is not None else spark.createDataFrame([], schema)


def stream_ingest_prices(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    return _appended(spark, folder, max_rows, "price_feed", loaders.PRICE_OUT)


def stream_ingest_dividends(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    schema = "dividend_id bigint, stock_id bigint, ticker string, fetched_at timestamp, pos int, date int, dividend bigint"
    return _appended(spark, folder, max_rows, "dividend_feed", schema)


def stream_ingest_insider(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    schema = ("transaction_id bigint, stock_id bigint, ticker string, fetched_at timestamp, pos int, "
              "filing_date int, transaction_date int, transaction_price bigint, share bigint, change bigint")
    return _appended(spark, folder, max_rows, "insider_feed", schema)


def stream_ingest_news(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    schema = ("news_id bigint, sentiment_id bigint, ticker string, fetched_at timestamp, page int, pos int, "
              "url string, title string, sentiment double")
    return _appended(spark, folder, max_rows, "news_feed", schema)


def stream_ingest_all(spark: SparkSession, folder: str, max_rows=ingest.DEFAULT_MAX_ROWS) -> DataFrame:
    """All four feeds as one stream into one set of stored tables; returns the rows added per ticker and table."""
    return _feed_stream(spark, folder, max_rows, *ordered.FEEDS).rows_added()


def stream_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder)
    loader = loaders.RejectStreamLoader(wh, _landed(spark, folder, "watchlist"))
    tagged = [
        loaders.stream_source(spark, folder, table).withColumn("feed", F.lit(name))
        for name, (table, _) in schemas.JSON_FEEDS.items()
    ]
    source = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    loaders.run_until_caught_up(source, loader.handle, scratch_folder(spark, "stream-rejects"))
    rows = loaders.rejects_of(wh)
    if rows is None:
        return spark.createDataFrame([], "feed string, symbol string, fetched_at timestamp, page int, pos int, "
                                         "reason string, record string")
    return rows


def stream_close_stats(spark: SparkSession, folder: str) -> DataFrame:
    out = _outputs(spark)
    stream = loaders.stream_source(spark, folder, "stock_prices")
    return loaders.stream_close_stats(_stored(spark, folder, "stocks"), stream, out, scratch_folder(spark, "stream-close"))
