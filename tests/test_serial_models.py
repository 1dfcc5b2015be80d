"""Loading jobs agree with plain serial models of the same rules, and their ids obey the id laws."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import serial_models as m
from datasets import data_dir

from tickerlake.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def folder_path(name):
    path = data_dir() / name
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


def rounded(values):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in values)


def bag(items):
    return Counter(rounded(i) for i in items)


def stored_max(folder, table, key):
    values = [v for v in pq.read_table(f"{folder}/{table}.parquet").column(key).to_pylist() if v is not None]
    return max(values, default=0)


@pytest.mark.parametrize("name", FOLDERS)
def test_ingest_prices(spark, name):
    folder = folder_path(name)
    got = jobs.ingest_prices(spark, folder).collect()
    want = m.ingest_prices(folder)
    assert bag((r.ticker, r.date, r.close) for r in got) == bag((s, d, c) for s, _, d, c in want)
    ids = [r.price_id for r in got]
    assert len(set(ids)) == len(ids) and min(ids, default=10**18) > stored_max(folder, "stock_prices", "price_id")


@pytest.mark.parametrize("name", FOLDERS)
def test_ingest_dividends_and_insider(spark, name):
    folder = folder_path(name)
    got = jobs.ingest_dividends(spark, folder).collect()
    want = m.record_runs(folder, "dividend_feed", "historical", m.dividend_outcome, 6, latest_only=True)
    assert bag((r.ticker, r.date, r.dividend) for r in got) == bag((w[0], w[3], w[4]) for w in want)
    got = jobs.ingest_insider(spark, folder).collect()
    want = m.record_runs(folder, "insider_feed", "data", m.insider_outcome, 6, latest_only=True)
    assert bag((r.ticker, r.filing_date, r.transaction_date, r.transaction_price, r.share, r.change) for r in got) \
        == bag((w[0], *w[3:]) for w in want)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_ingest_news_claims(spark, name):
    folder = folder_path(name)
    got = jobs.ingest_news(spark, folder).collect()
    want = m.ingest_news(folder)
    assert bag((r.ticker, r.url, r.title, r.sentiment) for r in got) == bag((w[0], w[4], w[5], w[6]) for w in want)
    assert len({r.news_id for r in got}) == len(got) == len({r.sentiment_id for r in got})


@pytest.mark.parametrize("name", FOLDERS)
def test_stream_prices(spark, name):
    folder = folder_path(name)
    got = jobs.stream_ingest_prices(spark, folder).collect()
    want = m.stream_prices(folder)
    assert bag((r.ticker, r.fetched_at, r.date, r.close) for r in got) == bag(want)
    ordered = sorted(got, key=lambda r: (r.fetched_at, r.ticker))
    assert len({r.price_id for r in got}) == len(got)
    assert all(a.price_id < b.price_id for a, b in zip(ordered, ordered[1:]) if a.fetched_at < b.fetched_at)


@pytest.mark.parametrize("name", FOLDERS)
def test_stream_records(spark, name):
    folder = folder_path(name)
    got = jobs.stream_ingest_dividends(spark, folder).collect()
    want = m.record_runs(folder, "dividend_feed", "historical", m.dividend_outcome, 6, latest_only=False)
    assert bag((r.ticker, r.fetched_at, r.pos, r.date, r.dividend) for r in got) == bag(want)
    got = jobs.stream_ingest_insider(spark, folder).collect()
    want = m.record_runs(folder, "insider_feed", "data", m.insider_outcome, 6, latest_only=False)
    assert bag((r.ticker, r.fetched_at, r.pos, r.filing_date, r.transaction_date, r.transaction_price, r.share,
                r.change) for r in got) == bag(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_stream_news(spark, name):
    folder = folder_path(name)
    got = jobs.stream_ingest_news(spark, folder).collect()
    want = m.stream_news(folder)
    assert bag((r.ticker, r.fetched_at, r.page, r.pos, r.url, r.title, r.sentiment) for r in got) == bag(want)


def test_stream_rejects_equal_batch_rejects(spark):
    folder = folder_path("sf0.001")

    def keys(df):
        return Counter((r.feed, r.symbol, r.fetched_at, r.page, r.pos, r.reason) for r in df.collect())

    assert keys(jobs.stream_feed_rejects(spark, folder)) == keys(jobs.feed_rejects(spark, folder))


def test_backfill_union_equals_uncapped_load(spark):
    folder = folder_path("sf0.001")
    runs = jobs.backfill_prices(spark, folder, max_rows=6).collect()
    uncapped = jobs.ingest_prices(spark, folder, max_rows=None).collect()
    assert bag((r.ticker, r.date, r.close) for r in runs) == bag((r.ticker, r.date, r.close) for r in uncapped)
    per_run = Counter((r.ticker, r.run) for r in runs)
    assert max(per_run.values()) <= 6
    by_run = sorted(runs, key=lambda r: r.run)
    assert all(a.price_id < b.price_id for a, b in zip(by_run, by_run[1:]) if a.run < b.run)


@pytest.mark.parametrize("name", FOLDERS)
def test_load_counts(spark, name):
    folder = folder_path(name)
    got = Counter({(r.ticker, r.feed, r.outcome): r.n for r in jobs.ingest_counts(spark, folder).collect()})
    assert got == m.load_counts(folder)
