"""Landed inputs read the same from Parquet, CSV and JSON with the fixed schema."""

import datetime as dt

from builders import bar

from tickerlake import schemas
from tickerlake.sources.feeds import read_price_feed
from tickerlake.sources.landed import read_landed


def test_price_feed_formats_agree(spark, tmp_path):
    rows = [bar("AAA", dt.date(2024, 12, 2), 10.5), bar("AAA", dt.date(2024, 12, 3), 11.0, hour=13, minute=47)]
    df = spark.createDataFrame(rows, schemas.PRICE_FEED)
    df.write.parquet(str(tmp_path / "price_feed.parquet"))
    df.write.option("header", True).csv(str(tmp_path / "price_feed.csv"))
    df.write.json(str(tmp_path / "price_feed.json"))
    results = []
    for fmt in ("parquet", "csv", "json"):
        got = read_price_feed(read_landed(spark, str(tmp_path), "price_feed", fmt))
        results.append(sorted((r.symbol, r.ts, r.day, r.close) for r in got.collect()))
    assert results[0] == results[1] == results[2]
    assert [r[2] for r in results[0]] == [20241202, 20241203]
