-- Landed bars whose ticker has no stored bar on that day.
WITH bars AS (
    SELECT symbol, ts, (year(ts) * 10000 + month(ts) * 100 + day(ts))::INTEGER AS day,
           CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
           CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
           CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
           CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
           fetched_at
    FROM price_feed
)
SELECT b.* FROM bars b LEFT JOIN stocks s ON s.ticker = b.symbol
WHERE NOT EXISTS (SELECT 1 FROM stock_prices p WHERE p.stock_id = s.stock_id AND p.date = b.day)
