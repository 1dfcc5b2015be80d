-- Ticker-days whose midnight closes differ between landed responses.
WITH b AS (
    SELECT symbol, (year(ts) * 10000 + month(ts) * 100 + day(ts))::INTEGER AS day, fetched_at, close
    FROM price_feed WHERE ts = date_trunc('day', ts) AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
),
r AS (SELECT symbol, day, fetched_at, min(close) AS lo FROM b GROUP BY ALL),
d AS (
    SELECT symbol, day, count(*)::BIGINT AS n_responses, min(lo) AS min_close,
           arg_min(lo, fetched_at) AS first_close, arg_max(lo, fetched_at) AS last_close
    FROM r GROUP BY ALL
),
m AS (SELECT symbol, day, max(close) AS max_close FROM b GROUP BY ALL)
SELECT d.symbol, d.day, d.n_responses, d.min_close, m.max_close, d.first_close, d.last_close
FROM d JOIN m USING (symbol, day) WHERE d.min_close <> m.max_close
