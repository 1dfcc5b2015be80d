-- Per ticker, the largest close-to-close gain and drop, each with its earliest date.
WITH r AS (
    SELECT ticker, date, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret
    FROM (
        SELECT s.ticker, p.date, p.close,
               lag(p.close) OVER (PARTITION BY s.ticker ORDER BY p.date ASC NULLS LAST, p.price_id) AS prev_close
        FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
    )
),
e AS (SELECT ticker, max(ret) AS best_return, min(ret) AS worst_return FROM r WHERE ret IS NOT NULL GROUP BY ticker)
SELECT e.ticker, e.best_return,
       (SELECT min(r.date) FROM r WHERE r.ticker = e.ticker AND r.ret = e.best_return) AS best_date,
       e.worst_return,
       (SELECT min(r.date) FROM r WHERE r.ticker = e.ticker AND r.ret = e.worst_return) AS worst_date
FROM e
