-- Each distinct feed symbol with the id of the stocks ticker equal to it.
SELECT f.symbol, s.stock_id
FROM (SELECT symbol FROM price_feed UNION SELECT symbol FROM dividend_feed
      UNION SELECT symbol FROM insider_feed UNION SELECT symbol FROM news_feed) f
LEFT JOIN stocks s ON s.ticker = f.symbol
