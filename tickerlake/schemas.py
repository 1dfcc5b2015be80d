"""Fixed schemas of the stored tables and the landed inputs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOCKS = _schema(("stock_id", LongType()), ("ticker", StringType()))
STOCK_PRICES = _schema(
    ("price_id", LongType()),
    ("stock_id", LongType()),
    ("date", IntegerType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
)
DIVIDENDS = _schema(
    ("dividend_id", LongType()),
    ("stock_id", LongType()),
    ("date", IntegerType()),
    ("dividend", LongType()),
)
INSIDER_TRANSACTIONS = _schema(
    ("transaction_id", LongType()),
    ("stock_id", LongType()),
    ("filing_date", IntegerType()),
    ("transaction_date", IntegerType()),
    ("transaction_price", LongType()),
    ("share", LongType()),
    ("change", LongType()),
)
NEWS = _schema(("news_id", LongType()), ("url", StringType()), ("title", StringType()))
SENTIMENTS = _schema(
    ("sentiment_id", LongType()),
    ("news_id", LongType()),
    ("stock_id", LongType()),
    ("sentiment", DoubleType()),
)

# The six stored tables in declared order, each with its key column.
STORED = {
    "stocks": STOCKS,
    "stock_prices": STOCK_PRICES,
    "dividends": DIVIDENDS,
    "insider_transactions": INSIDER_TRANSACTIONS,
    "news": NEWS,
    "sentiments": SENTIMENTS,
}
KEY_COLUMN = {name: schema.fields[0].name for name, schema in STORED.items()}

WATCHLIST = _schema(("ticker", StringType()), ("ticker_ord", LongType()))
PRICE_FEED = _schema(
    ("symbol", StringType()),
    ("ts", TimestampNTZType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("volume", LongType()),
    ("fetched_at", TimestampType()),
)
JSON_FEED = _schema(
    ("symbol", StringType()),
    ("page", IntegerType()),
    ("status", IntegerType()),
    ("language", StringType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

LANDED = {
    "watchlist": WATCHLIST,
    "price_feed": PRICE_FEED,
    "dividend_feed": JSON_FEED,
    "insider_feed": JSON_FEED,
    "news_feed": JSON_FEED,
}

# Name of each JSON feed in outputs, and the array in its body holding the records.
JSON_FEEDS = {
    "dividends": ("dividend_feed", "historical"),
    "insider": ("insider_feed", "data"),
    "news": ("news_feed", "data"),
}
