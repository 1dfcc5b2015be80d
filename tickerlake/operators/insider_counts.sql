-- Stored insider rows per ticker; tickers with none are absent.
SELECT s.ticker, count(t.transaction_id)::BIGINT AS total_transactions
FROM insider_transactions t JOIN stocks s ON t.stock_id = s.stock_id
GROUP BY s.ticker
