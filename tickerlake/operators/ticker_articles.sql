-- Stored article scores with ticker and, when present, the news url and title.
SELECT se.sentiment_id, s.ticker, se.news_id, n.url, n.title, se.sentiment
FROM sentiments se JOIN stocks s ON se.stock_id = s.stock_id
LEFT JOIN news n ON n.news_id = se.news_id
