"""Loading runs: landed feeds into the six stored tables.

A run reads, per watched symbol, only its latest fetch of each feed, and
appends in one batch:

* ``stocks``: every distinct watchlist ticker text that stocks lacks;
* ``stock_prices``: unseen days from the trailing six months, first ``max_rows`` per ticker;
* ``dividends`` and ``insider_transactions``: valid records, first ``max_rows`` per
  ticker, appended again on every run (the providers give no reliable record key,
  so repeats across runs are stored again and inflate totals by design);
* ``news`` and ``sentiments``: unseen article urls, claimed in watchlist order
  under the cap, scored, with one shared new id per article.

Besides the tables, a run writes its rejected records, failed payloads and
per-ticker load counts. Every output of a batch is staged first and committed
together (see ``Warehouse``); a run that finds an unfinished batch completes it
before anything else. Each table's new rows are computed from the committed
tables only, so recomputing a batch after an interruption gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import loading, replay, validation
from tickerlake.operators.ids import assign_ids
from tickerlake.session import checkpoint_root
from tickerlake.sources import feeds
from tickerlake.sources.landed import read_landed
from tickerlake.sources.warehouse import Warehouse

DEFAULT_MAX_ROWS = 6
STORED_ORDER = ["stocks", "stock_prices", "dividends", "insider_transactions", "news", "sentiments"]


@dataclass
class LandedInputs:
    watchlist: DataFrame
    price_feed: DataFrame
    dividend_feed: DataFrame
    insider_feed: DataFrame
    news_feed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LandedInputs":
        return cls(*(read_landed(spark, folder, name) for name in
                     ("watchlist", "price_feed", "dividend_feed", "insider_feed", "news_feed")))


class LoadingRun:
    """One loading batch against a warehouse. Frames are computed lazily and reused."""

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: LandedInputs,
        max_rows: int | None = DEFAULT_MAX_ROWS,
        as_of: dt.date = loading.DEFAULT_AS_OF,
    ):
        self.wh = warehouse
        self.inputs = inputs
        self.max_rows = max_rows
        self.as_of = as_of
        self.spark = warehouse.spark
        checkpoint_root(self.spark)
        self.wh.create_tables()
        self.batch_id = warehouse.next_batch_id()
        self.paths: dict[str, str] = {}

    # ----- shared inputs -----------------------------------------------------------------------
    @cached_property
    def order(self) -> DataFrame:
        """Watched ticker texts with their lowest ticker_ord."""
        return loading.load_order(self.inputs.watchlist)

    @cached_property
    def max_ids(self) -> dict[str, int]:
        """Largest stored key of every table before this batch (one job)."""
        return self.wh.max_ids()

    def _batch(self, feed: DataFrame) -> DataFrame:
        return loading.batch_responses(feed, self.inputs.watchlist)

    @cached_property
    def record_responses(self) -> dict[str, DataFrame]:
        """The dividend and insider responses that this run reads."""
        return {"dividends": self._batch(self.inputs.dividend_feed), "insider": self._batch(self.inputs.insider_feed)}

    @cached_property
    def new_stocks(self) -> DataFrame:
        return loading.new_tickers(self.inputs.watchlist, self.wh.table("stocks"), self.max_ids["stocks"])

    @cached_property
    def stocks(self) -> DataFrame:
        """Committed stocks plus this batch's registrations (read back from the staged output)."""
        path = self.stage("stocks", lambda: self.new_stocks)
        staged = self.spark.read.schema(schemas.STOCKS).parquet(path)
        return self.wh.table("stocks").unionByName(staged)

    def _ticker_ids(self) -> DataFrame:
        return self.stocks.select(F.col("ticker").alias("symbol"), "stock_id")

    def _with_order(self, df: DataFrame) -> DataFrame:
        return df.join(self.order.withColumnRenamed("ticker", "symbol"), "symbol")

    # ----- prices ------------------------------------------------------------------------------
    @cached_property
    def price_bars(self) -> DataFrame:
        """Latest-response bars of watched symbols, classified: ``in_window`` and ``known``.

        Filters run before copy removal, so only the latest responses are shuffled;
        the stored side is cut to the lookback days, which reach the Parquet scan.
        """
        low, high = loading.lookback_bounds(self.as_of)
        bars = feeds.read_price_feed(feeds.distinct_bars(self._batch(self.inputs.price_feed)))
        bars = self._with_order(bars).join(self._ticker_ids(), "symbol", "left")
        # Stored bars are cut to the lookback days (pushed to the scan) and to the watched
        # stocks (a semi-join with a watchlist-sized side), before any shuffle of them.
        watched_ids = self._with_order(self._ticker_ids()).select("stock_id")
        stored = loading.stored_days(
            self.wh.table("stock_prices").where(F.col("date").between(low, high))
            .join(watched_ids, "stock_id", "left_semi")
        ).withColumn("known", F.lit(True))
        return (
            bars.withColumn("in_window", F.col("day").between(low, high))
            .join(stored, ["stock_id", "day"], "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
            .checkpoint()
        )

    def price_candidates(self) -> DataFrame:
        return self.price_bars.where(F.col("in_window") & ~F.col("known"))

    def price_rows_from(self, candidates: DataFrame, max_price_id: int) -> DataFrame:
        capped = loading.first_n(candidates, ["symbol"], ["ts", "fetched_at"], self.max_rows)
        with_ids = assign_ids(capped, ["ticker_ord", "ts", "fetched_at"], max_price_id, "price_id")
        return with_ids.select(
            "price_id", "stock_id", F.col("symbol").alias("ticker"), F.col("day").alias("date"),
            "open", "close", "high", "low", "ts", "fetched_at", "ticker_ord",
        )

    @cached_property
    def price_rows(self) -> DataFrame:
        return self.price_rows_from(self.price_candidates(), self.max_ids["stock_prices"])

    # ----- dividends and insider trades --------------------------------------------------------
    @cached_property
    def dividend_records(self) -> DataFrame:
        return self._with_order(validation.dividend_records(feeds.distinct_responses(self.record_responses["dividends"]))).checkpoint()

    @cached_property
    def insider_records(self) -> DataFrame:
        return self._with_order(validation.insider_records(feeds.distinct_responses(self.record_responses["insider"]))).checkpoint()

    def _capped_records(self, records: DataFrame, table: str, key: str) -> DataFrame:
        valid = records.where(F.col("reason").isNull())
        capped = loading.first_n(valid, ["symbol"], ["page", "pos"], self.max_rows)
        with_ids = assign_ids(capped, ["ticker_ord", "page", "pos"], self.max_ids[table], key)
        return with_ids.join(self._ticker_ids(), "symbol").withColumnRenamed("symbol", "ticker")

    @cached_property
    def dividend_rows(self) -> DataFrame:
        rows = self._capped_records(self.dividend_records, "dividends", "dividend_id")
        return rows.select(
            "dividend_id", "stock_id", "ticker", F.col("date_key").alias("date"),
            F.col("cents").alias("dividend"), "fetched_at", "pos",
        )

    @cached_property
    def insider_rows(self) -> DataFrame:
        rows = self._capped_records(self.insider_records, "insider_transactions", "transaction_id")
        return rows.select(
            "transaction_id", "stock_id", "ticker", "filing_date", "transaction_date",
            F.col("price_cents").alias("transaction_price"), "share", "change", "fetched_at", "pos",
        )

    # ----- news --------------------------------------------------------------------------------
    @cached_property
    def news_pages(self) -> DataFrame:
        """Pages of each watched symbol's latest English fetch, with read and stop flags."""
        return feeds.news_pages(self._batch(feeds.scope_news(self.inputs.news_feed)))

    @cached_property
    def news_articles(self) -> DataFrame:
        """Articles of the read pages, scored and flagged ``known`` when their url is stored."""
        articles = validation.scored_articles(feeds.page_articles(self.news_pages))
        # Only stored urls that this batch delivers matter: the batch's url set filters the
        # stored column before it is deduplicated and joined.
        batch_urls = articles.select("url").where(F.col("url").isNotNull()).distinct()
        stored = (
            self.wh.table("news").select("url").join(batch_urls, "url", "left_semi").distinct()
        )
        return (
            self._with_order(articles)
            .withColumnRenamed("symbol", "ticker")
            .join(stored.withColumn("known", F.lit(True)), "url", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
            .checkpoint()
        )

    @cached_property
    def news_claims(self) -> DataFrame:
        candidates = self.news_articles.where(~F.col("known") & ~F.col("rejected"))
        return loading.claim_articles(candidates, self.max_rows)

    @cached_property
    def news_rows(self) -> DataFrame:
        # Written once and read back by both tables: an interrupted batch that is finished
        # later, when newer pages have landed, still gives every article its own score.
        path = self.wh.stage_output(self.batch_id, "article_rows", lambda: loading.link_sentiments(
            self.news_claims, self.stocks, self.max_ids["news"], self.max_ids["sentiments"]
        ))
        return self.spark.read.parquet(path)

    # ----- side outputs ------------------------------------------------------------------------
    def failed_payloads(self) -> DataFrame:
        """Failed responses this run read: record feeds' latest responses, and the news page
        that ended a fetch's reading."""
        record_feeds = [
            feeds.response_status(feeds.distinct_responses(df))
            .where(F.col("failure").isNotNull())
            .select(F.lit(name).alias("feed"), "symbol", "fetched_at", "page", "status", F.col("failure").alias("reason"))
            for name, df in self.record_responses.items()
        ]
        news = self.news_pages.where(F.col("stop") & F.col("failure").isNotNull()).select(
            F.lit("news").alias("feed"), "symbol", "fetched_at", "page", "status", F.col("failure").alias("reason")
        )
        return reduce(DataFrame.unionByName, record_feeds + [news])

    def rejects(self, which: tuple[str, ...] = ("dividends", "insider", "news")) -> DataFrame:
        """Records of this run's responses that were skipped or rejected, with the reason."""
        def shaped(df: DataFrame, feed: str, rec: str) -> DataFrame:
            return df.select(
                F.lit(feed).alias("feed"), "symbol", "fetched_at", "page", "pos", "reason",
                F.to_json(rec).alias("record"),
            )

        parts = []
        if "dividends" in which:
            parts.append(shaped(self.dividend_records.where(F.col("reason").isNotNull()), "dividends", "rec"))
        if "insider" in which:
            parts.append(shaped(self.insider_records.where(F.col("reason").isNotNull()), "insider", "rec"))
        if "news" in which:
            news = self.news_articles.where(F.col("rejected") & ~F.col("known")).withColumn(
                "reason", F.lit("null_score")
            ).withColumnRenamed("ticker", "symbol")
            parts.append(shaped(news, "news", "art"))
        return reduce(DataFrame.unionByName, parts)

    def load_counts(self) -> DataFrame:
        """Per ticker, feed and outcome, how many records or bars this run handled (nonzero only).

        Every bar, record, article and failed response gets one outcome; one
        aggregation then counts them.
        """
        loaded = F.lit(True).alias("loaded")
        bars = self.price_bars.join(
            self.price_rows.select(F.col("ticker").alias("symbol"), "ts", "fetched_at", loaded),
            ["symbol", "ts", "fetched_at"], "left",
        ).select(
            F.col("symbol").alias("ticker"), F.lit("prices").alias("feed"),
            F.when(~F.col("in_window"), "skipped").when(F.col("known"), "known")
            .when(F.col("loaded").isNotNull(), "loaded").otherwise("over_cap").alias("outcome"),
        )

        def records(all_records: DataFrame, rows: DataFrame, feed: str) -> DataFrame:
            marked = all_records.join(
                rows.select(F.col("ticker").alias("symbol"), "fetched_at", "pos", loaded),
                ["symbol", "fetched_at", "pos"], "left",
            )
            outcome = (
                F.when(F.col("reason").isin("missing_date", "missing_amount"), "skipped")
                .when(F.col("reason").isNotNull(), "rejected")
                .when(F.col("loaded").isNotNull(), "loaded")
                .otherwise("over_cap")
            )
            return marked.select(F.col("symbol").alias("ticker"), F.lit(feed).alias("feed"), outcome.alias("outcome"))

        articles = self.news_articles
        claimed = self.news_claims.select("ticker", "page", "pos", F.lit(True).alias("claimed"))
        claimer = self.news_claims.where(F.col("url").isNotNull()).select(
            "url", F.col("ticker_ord").alias("claimer_ord")
        )
        first_in_ticker = loading.first_per_url(
            articles.where(~F.col("known") & ~F.col("rejected")), ["ticker"], ["page", "pos"]
        ).select("ticker", "page", "pos", F.lit(True).alias("first_seen"))
        marked = (
            articles.join(claimed, ["ticker", "page", "pos"], "left")
            .join(first_in_ticker, ["ticker", "page", "pos"], "left")
            .join(claimer, "url", "left")
        )
        news_outcome = (
            F.when(F.col("known"), "known")
            .when(F.col("rejected"), "rejected")
            .when(F.col("claimed").isNotNull(), "loaded")
            .when(
                F.col("url").isNotNull()
                & (F.col("first_seen").isNull() | (F.col("claimer_ord") < F.col("ticker_ord"))),
                "taken",
            )
            .otherwise("over_cap")
        )
        news = marked.select("ticker", F.lit("news").alias("feed"), news_outcome.alias("outcome"))
        failed = self.failed_payloads().select(
            F.col("symbol").alias("ticker"), "feed", F.lit("failed_payload").alias("outcome")
        )
        every = reduce(DataFrame.unionByName, [
            bars,
            records(self.dividend_records, self.dividend_rows, "dividends"),
            records(self.insider_records, self.insider_rows, "insider"),
            news,
            failed,
        ])
        return every.groupBy("ticker", "feed", "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("n"))

    # ----- staging and commit ------------------------------------------------------------------
    def stage(self, table: str, make_rows) -> str:
        if table not in self.paths:
            self.paths[table] = self.wh.stage(self.batch_id, table, make_rows)
        return self.paths[table]

    def stage_table(self, table: str) -> str:
        """Stage one stored table's rows for this batch (stocks first, as the others use it)."""
        self.stocks  # registers unseen tickers before any fact is computed
        frames = {
            "stock_prices": lambda: self.price_rows,
            "dividends": lambda: self.dividend_rows,
            "insider_transactions": lambda: self.insider_rows,
            "news": lambda: self.news_rows,
            "sentiments": lambda: self.news_rows,
        }
        if table == "stocks":
            return self.paths["stocks"]
        return self.stage(table, frames[table])

    def stage_side_outputs(self) -> None:
        for name, frame in (
            ("rejects", self.rejects),
            ("failed_payloads", self.failed_payloads),
            ("load_counts", self.load_counts),
        ):
            self.wh.stage_output(self.batch_id, name, frame)

    def run(self) -> DataFrame:
        """Stage every output of the batch, commit it, and report rows added per table."""
        for table in STORED_ORDER:
            self.stage_table(table)
        self.stage_side_outputs()
        counts = self.wh.commit(self.batch_id, self.paths)
        return rows_added_frame(self.spark, counts)


def rows_added_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(name, int(counts.get(name, 0))) for name in STORED_ORDER], "table_name string, rows_added bigint"
    )


def ingest_all(
    warehouse: Warehouse,
    inputs: LandedInputs,
    max_rows: int | None = DEFAULT_MAX_ROWS,
    as_of: dt.date = loading.DEFAULT_AS_OF,
) -> DataFrame:
    """Run one loading batch; an unfinished earlier batch is completed first and reported
    on its own run, so call again for the new batch."""
    return LoadingRun(warehouse, inputs, max_rows, as_of).run()


def backfill_prices(
    warehouse: Warehouse,
    inputs: LandedInputs,
    max_rows: int = DEFAULT_MAX_ROWS,
    as_of: dt.date = loading.DEFAULT_AS_OF,
) -> DataFrame:
    """Repeat capped price loads until a run adds nothing; each run is appended as its own batch.

    Runs interact only through the days stored for the same stock, so they are replayed
    on one small row per stock and day of the lookback window, and the bars of each day
    follow. Keys follow (run, watchlist position, bar time), so they grow with the run.
    Each run's rows are then appended and committed in run order, and a final empty run
    closes the backfill.
    """
    if max_rows is None or max_rows < 1:
        raise ValueError("backfill needs max_rows of at least 1")
    first = LoadingRun(warehouse, inputs, max_rows, as_of)
    first.stage_table("stocks")
    new_bars = first.price_candidates()
    runs = replay.number_runs(replay.count_days(new_bars, ["stock_id"]), max_rows)
    rows = assign_ids(replay.pick_bars(new_bars, runs, ["stock_id"]), ["run", "ticker_ord", "ts", "fetched_at"], first.max_ids["stock_prices"], "price_id")
    rows = rows.select(
        "run", "price_id", "stock_id", F.col("symbol").alias("ticker"), F.col("day").alias("date"),
        "open", "close", "high", "low",
    ).checkpoint()
    sizes = {r.run: r["count"] for r in rows.groupBy("run").count().collect()}
    for number in range(1, max(sizes, default=0) + 2):
        batch_id = first.batch_id if number == 1 else warehouse.next_batch_id()
        paths = dict(first.paths) if number == 1 else {}
        this_run = rows.where(F.col("run") == number)
        paths["stock_prices"] = warehouse.stage(batch_id, "stock_prices", lambda: this_run)
        warehouse.commit(batch_id, paths, known={"stock_prices": sizes.get(number, 0)})
    return rows
