"""Landed inputs: the watchlist and the four provider feeds, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.sources import fs


def table_path(folder: str, name: str) -> str:
    """A table stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed input (``watchlist``, ``price_feed``, ``dividend_feed``, ``insider_feed``, ``news_feed``).

    Landed tables are Parquet by default; ``fmt`` "csv" (with a header) or "json"
    (one object per line) reads ``<folder>/<name>.<fmt>`` with the same fixed schema.
    """
    schema = schemas.LANDED[name]
    if fmt == "parquet":
        return read_parquet(spark, table_path(folder, name), schema)
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unknown landed format {fmt!r}")


def read_stored_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A stored table kept as ``<folder>/<name>.parquet``, or None if the folder lacks it."""
    path = table_path(folder, name)
    if not fs.exists(spark, path):
        return None
    return read_parquet(spark, path, schemas.STORED[name])
