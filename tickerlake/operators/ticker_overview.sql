-- One dashboard row per stocks row.
WITH bars AS (
    SELECT s.ticker, p.date, p.close FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
), stats AS (
    SELECT ticker, count(*) AS n_bars,
           round(avg(close)::DECIMAL(28, 9), 2)::DOUBLE AS avg_closing_price,
           min(close) AS min_price, max(close) AS max_price
    FROM bars GROUP BY ticker
), ext AS (
    SELECT st.ticker,
           (SELECT min(b.date) FROM bars b WHERE b.ticker = st.ticker AND b.close = st.min_price) AS min_date,
           (SELECT min(b.date) FROM bars b WHERE b.ticker = st.ticker AND b.close = st.max_price) AS max_date
    FROM stats st
), divs AS (
    SELECT s.ticker,
           coalesce(round((sum(d.dividend)::DOUBLE / 100)::DECIMAL(28, 9), 2)::DOUBLE, 0.0) AS total_dividends
    FROM stocks s LEFT JOIN dividends d ON s.stock_id = d.stock_id GROUP BY s.ticker
), ins AS (
    SELECT s.ticker, count(t.transaction_id) AS total_transactions
    FROM insider_transactions t JOIN stocks s ON t.stock_id = s.stock_id GROUP BY s.ticker
), sen AS (
    SELECT s.ticker, round(avg(se.sentiment)::DECIMAL(28, 9), 2)::DOUBLE AS avg_sentiment
    FROM sentiments se JOIN stocks s ON se.stock_id = s.stock_id GROUP BY s.ticker
)
SELECT s.ticker, coalesce(st.n_bars, 0)::BIGINT AS n_bars, st.avg_closing_price, st.min_price, st.max_price,
       ext.min_date, ext.max_date, coalesce(divs.total_dividends, 0.0) AS total_dividends,
       coalesce(ins.total_transactions, 0)::BIGINT AS total_transactions, sen.avg_sentiment
FROM stocks s
LEFT JOIN stats st ON st.ticker = s.ticker
LEFT JOIN ext ON ext.ticker = s.ticker
LEFT JOIN divs ON divs.ticker = s.ticker
LEFT JOIN ins ON ins.ticker = s.ticker
LEFT JOIN sen ON sen.ticker = s.ticker
