-- Tickers with at least one stored bar.
SELECT DISTINCT s.ticker FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
