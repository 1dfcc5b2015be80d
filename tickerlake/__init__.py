"""tickerlake: stock-market loading and reporting jobs on Spark DataFrames.

The package loads landed provider feeds (daily price bars, dividends, insider
trades and news pages) into six stored Parquet tables and computes per-ticker
statistics, chart datasets and a text report from them.

Modules:
    functions  column expressions (dates, money, rounding, JSON records, sentiment, text)
    sources    readers for landed feeds and the stored-table warehouse
    operators  DataFrame -> DataFrame steps (analytics, validation, loading, ids)
    plans      end-to-end jobs (ingestion runs, reports) and their (spark, folder) entry points
    streaming  Structured Streaming versions of the loaders
"""

__version__ = "0.1.0"
