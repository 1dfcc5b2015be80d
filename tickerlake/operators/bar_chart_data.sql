-- The four bar-chart datasets as (chart, ticker, value).
SELECT 'avg_closing_price' AS chart, s.ticker, round(avg(p.close)::DECIMAL(28, 9), 2)::DOUBLE AS value
FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id GROUP BY s.ticker
UNION ALL
SELECT 'total_dividends', s.ticker,
       coalesce(round((sum(d.dividend)::DOUBLE / 100)::DECIMAL(28, 9), 2)::DOUBLE, 0.0)
FROM stocks s LEFT JOIN dividends d ON s.stock_id = d.stock_id GROUP BY s.ticker
UNION ALL
SELECT 'total_transactions', s.ticker, count(t.transaction_id)::DOUBLE
FROM insider_transactions t JOIN stocks s ON t.stock_id = s.stock_id GROUP BY s.ticker
UNION ALL
SELECT 'avg_sentiment', s.ticker, round(avg(se.sentiment)::DECIMAL(28, 9), 2)::DOUBLE
FROM sentiments se JOIN stocks s ON se.stock_id = s.stock_id GROUP BY s.ticker
