-- Lowest and highest close per ticker with the earliest date of each.
WITH bars AS (
    SELECT s.ticker, p.date, p.close
    FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
    WHERE p.close IS NOT NULL
), ext AS (
    SELECT ticker, min(close) AS min_price, max(close) AS max_price FROM bars GROUP BY ticker
)
SELECT e.ticker, e.min_price,
       (SELECT min(b.date) FROM bars b WHERE b.ticker = e.ticker AND b.close = e.min_price) AS min_date,
       e.max_price,
       (SELECT min(b.date) FROM bars b WHERE b.ticker = e.ticker AND b.close = e.max_price) AS max_date
FROM ext e
