-- Per watched ticker and JSON feed: last fetch, whether its first page failed, its record count.
WITH f AS (
    SELECT 'dividends' AS feed, symbol, fetched_at, page, status, body, '$.historical' AS path FROM dividend_feed
    UNION ALL SELECT 'insider', symbol, fetched_at, page, status, body, '$.data' FROM insider_feed
    UNION ALL SELECT 'news', symbol, fetched_at, page, status, body, '$.data' FROM news_feed
),
t AS (SELECT DISTINCT ticker FROM watchlist),
feeds AS (SELECT unnest(['dividends', 'insider', 'news']) AS feed),
last AS (SELECT feed, symbol, max(fetched_at) AS last_fetched_at FROM f GROUP BY ALL),
first_page AS (
    SELECT DISTINCT l.feed, l.symbol,
           f.status >= 400 OR f.body IS NULL OR NOT json_valid(f.body) AS failed,
           CASE WHEN f.status >= 400 OR f.body IS NULL OR NOT json_valid(f.body) THEN 0
                ELSE coalesce(json_array_length(json_extract(f.body, f.path)), 0) END AS n_records
    FROM last l JOIN f ON f.feed = l.feed AND f.symbol = l.symbol AND f.fetched_at = l.last_fetched_at AND f.page = 1
)
SELECT t.ticker, feeds.feed, l.last_fetched_at,
       CASE WHEN l.last_fetched_at IS NOT NULL THEN coalesce(p.failed, TRUE) END AS failed,
       CASE WHEN l.last_fetched_at IS NOT NULL THEN coalesce(p.n_records, 0) END::INTEGER AS n_records
FROM t CROSS JOIN feeds
LEFT JOIN last l ON l.feed = feeds.feed AND l.symbol = t.ticker
LEFT JOIN first_page p ON p.feed = feeds.feed AND p.symbol = t.ticker
