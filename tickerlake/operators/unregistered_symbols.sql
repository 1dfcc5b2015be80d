-- Watchlist tickers and feed symbols that no stocks ticker equals.
WITH seen AS (
    SELECT ticker AS symbol, TRUE AS on_watchlist, NULL AS feed FROM watchlist
    UNION ALL SELECT DISTINCT symbol, FALSE, 'prices' FROM price_feed WHERE symbol IS NOT NULL
    UNION ALL SELECT DISTINCT symbol, FALSE, 'dividends' FROM dividend_feed WHERE symbol IS NOT NULL
    UNION ALL SELECT DISTINCT symbol, FALSE, 'insider' FROM insider_feed WHERE symbol IS NOT NULL
    UNION ALL SELECT DISTINCT symbol, FALSE, 'news' FROM news_feed WHERE symbol IS NOT NULL
)
SELECT symbol, bool_or(on_watchlist) AS on_watchlist, count(DISTINCT feed)::INTEGER AS n_feeds
FROM seen WHERE symbol NOT IN (SELECT ticker FROM stocks)
GROUP BY symbol
