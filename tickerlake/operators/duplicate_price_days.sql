-- Stored ticker-days with two or more bars.
SELECT g.stock_id, s.ticker, g.date, g.n_bars, g.n_closes
FROM (
    SELECT stock_id, date, count(*)::BIGINT AS n_bars, count(DISTINCT close)::BIGINT AS n_closes
    FROM stock_prices WHERE date IS NOT NULL GROUP BY stock_id, date HAVING count(*) >= 2
) g LEFT JOIN stocks s ON s.stock_id = g.stock_id
