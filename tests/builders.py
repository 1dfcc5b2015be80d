"""Small hand-built tables for tests. Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import SparkSession

from tickerlake import schemas

FETCH = dt.datetime(2024, 12, 31, 12, 0, 0)


def body(obj) -> str:
    return json.dumps(obj)


def write_folder(spark: SparkSession, folder: Path, **rows) -> str:
    """Write every landed and stored table into ``folder`` as ``<name>.parquet``; absent ones empty."""
    all_schemas = {**schemas.LANDED, **schemas.STORED}
    for name, schema in all_schemas.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def json_response(symbol, obj, page=1, status=200, language=None, fetched_at=FETCH):
    return (symbol, page, status, language, None if obj is None else body(obj), fetched_at)


def bar(symbol, day: dt.date, close, fetched_at=FETCH, open_=None, hour=0, minute=0):
    ts = dt.datetime(day.year, day.month, day.day, hour, minute)
    return (symbol, ts, open_ if open_ is not None else close, close, close, close, 1000, fetched_at)


def article(url, score):
    return {"url": url, "title": url, "entities": [{"sentiment_score": score}]}
