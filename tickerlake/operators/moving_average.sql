-- Trailing seven-bar mean close per ticker in (date, price_id) order; null until seven non-null closes.
SELECT s.ticker, p.price_id, p.date, p.close,
       CASE WHEN count(*) OVER w = 7 AND count(p.close) OVER w = 7 THEN sum(p.close) OVER w / 7 END AS "7_day_avg"
FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
WINDOW w AS (PARTITION BY s.ticker ORDER BY p.date ASC NULLS LAST, p.price_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
