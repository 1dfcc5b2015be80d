-- Landed bars whose day lies within the six months up to 2024-12-31.
SELECT * FROM (
    SELECT symbol, ts, (year(ts) * 10000 + month(ts) * 100 + day(ts))::INTEGER AS day,
           CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
           CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
           CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
           CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
           fetched_at
    FROM price_feed
) WHERE day BETWEEN 20240630 AND 20241231
