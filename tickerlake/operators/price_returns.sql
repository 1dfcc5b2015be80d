-- Close-to-close return of every stored bar against the ticker's previous bar in (date, price_id) order.
SELECT ticker, price_id, date, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return
FROM (
    SELECT s.ticker, p.price_id, p.date, p.close,
           lag(p.close) OVER (PARTITION BY s.ticker ORDER BY p.date ASC NULLS LAST, p.price_id) AS prev_close
    FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
)
