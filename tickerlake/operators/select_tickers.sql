-- Stored bars of tickers equal to a watchlist ticker.
SELECT s.ticker, p.price_id, p.date, p.open, p.close, p.high, p.low
FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
WHERE s.ticker IN (SELECT ticker FROM watchlist)
