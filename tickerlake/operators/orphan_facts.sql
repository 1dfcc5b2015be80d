-- Facts whose parent stock (or article) is missing.
SELECT 'stock_prices' AS table_name, price_id AS row_id, 'stock' AS missing, stock_id AS ref_id
FROM stock_prices WHERE stock_id IS NULL OR stock_id NOT IN (SELECT stock_id FROM stocks)
UNION ALL
SELECT 'dividends', dividend_id, 'stock', stock_id
FROM dividends WHERE stock_id IS NULL OR stock_id NOT IN (SELECT stock_id FROM stocks)
UNION ALL
SELECT 'insider_transactions', transaction_id, 'stock', stock_id
FROM insider_transactions WHERE stock_id IS NULL OR stock_id NOT IN (SELECT stock_id FROM stocks)
UNION ALL
SELECT 'sentiments', sentiment_id, 'stock', stock_id
FROM sentiments WHERE stock_id IS NULL OR stock_id NOT IN (SELECT stock_id FROM stocks)
UNION ALL
SELECT 'sentiments', sentiment_id, 'news', news_id
FROM sentiments WHERE news_id IS NULL OR news_id NOT IN (SELECT news_id FROM news)
