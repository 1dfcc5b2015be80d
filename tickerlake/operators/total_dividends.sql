-- Dividend cents per stored ticker in dollars (9 then 2 places); 0.0 for non-payers.
SELECT s.ticker,
       coalesce(round((sum(d.dividend)::DOUBLE / 100)::DECIMAL(28, 9), 2)::DOUBLE, 0.0) AS total_dividends
FROM stocks s LEFT JOIN dividends d ON s.stock_id = d.stock_id
GROUP BY s.ticker
