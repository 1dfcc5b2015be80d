-- Watched tickers at least five trading days behind the stored calendar, or with no dated bar.
WITH dated AS (
    SELECT s.ticker, p.date FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id WHERE p.date IS NOT NULL
),
cal AS (SELECT DISTINCT date FROM dated),
latest AS (SELECT ticker, max(date) AS last_date FROM dated GROUP BY ticker),
behind AS (
    SELECT l.ticker, l.last_date, (SELECT count(*) FROM cal WHERE cal.date > l.last_date)::BIGINT AS days_behind
    FROM latest l
)
SELECT w.ticker, b.last_date::INTEGER AS last_date, b.days_behind
FROM (SELECT DISTINCT ticker FROM watchlist) w LEFT JOIN behind b ON b.ticker = w.ticker
WHERE b.last_date IS NULL OR b.days_behind >= 5
