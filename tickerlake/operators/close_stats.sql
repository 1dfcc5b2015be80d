-- Per ticker with stored bars: mean close (9 then 2 places), exact min and max close.
SELECT s.ticker,
       round(avg(p.close)::DECIMAL(28, 9), 2)::DOUBLE AS avg_closing_price,
       min(p.close) AS min_price,
       max(p.close) AS max_price
FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
GROUP BY s.ticker
