-- Every stored close with its ticker, by ticker then date.
SELECT s.ticker, p.date, p.close
FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
ORDER BY s.ticker, p.date
