-- The report lines, generated at 2024-12-31 18:00:00, tickers in code-point order.
WITH bars AS (
    SELECT s.ticker, p.date, p.close FROM stock_prices p JOIN stocks s ON p.stock_id = s.stock_id
),
stats AS (
    SELECT ticker, round(avg(close)::DECIMAL(28, 9), 2)::DOUBLE AS a, min(close) AS lo, max(close) AS hi
    FROM bars GROUP BY ticker
),
ext AS (
    SELECT st.ticker, st.lo, st.hi,
           (SELECT min(b.date) FROM bars b WHERE b.ticker = st.ticker AND b.close = st.lo) AS lo_date,
           (SELECT min(b.date) FROM bars b WHERE b.ticker = st.ticker AND b.close = st.hi) AS hi_date
    FROM stats st WHERE st.lo IS NOT NULL
),
divs AS (
    SELECT s.ticker, coalesce(round((sum(d.dividend)::DOUBLE / 100)::DECIMAL(28, 9), 2)::DOUBLE, 0.0) AS total
    FROM stocks s LEFT JOIN dividends d ON s.stock_id = d.stock_id GROUP BY s.ticker
),
ins AS (
    SELECT s.ticker, count(t.transaction_id) AS n
    FROM insider_transactions t JOIN stocks s ON t.stock_id = s.stock_id GROUP BY s.ticker
),
sen AS (
    SELECT s.ticker, round(avg(se.sentiment)::DECIMAL(28, 9), 2)::DOUBLE AS score
    FROM sentiments se JOIN stocks s ON se.stock_id = s.stock_id GROUP BY s.ticker
),
per_ticker AS (
    SELECT 1 AS section, ticker, ' - ' || ticker || ': Avg=$' || coalesce(a::VARCHAR, 'None') || ', Min=$'
           || coalesce(lo::VARCHAR, 'None') || ', Max=$' || coalesce(hi::VARCHAR, 'None') AS line FROM stats
    UNION ALL SELECT 2, ticker, ' - ' || ticker || ': $' || total::VARCHAR FROM divs
    UNION ALL SELECT 3, ticker, ' - ' || ticker || ': ' || n::VARCHAR || ' transactions' FROM ins
    UNION ALL SELECT 4, ticker, ' - ' || ticker || ': Sentiment Score = ' || coalesce(score::VARCHAR, 'None') FROM sen
    UNION ALL SELECT 5, ticker, ' - ' || ticker || ': Min=$' || lo::VARCHAR || ' on ' || coalesce(lo_date::VARCHAR, 'None')
           || ', Max=$' || hi::VARCHAR || ' on ' || coalesce(hi_date::VARCHAR, 'None') FROM ext
),
fixed(section, slot, line) AS (VALUES
    (0, 0, repeat('=', 50)), (0, 1, 'STOCK DATA ANALYSIS REPORT'), (0, 2, repeat('=', 50)),
    (0, 3, 'Generated on: 2024-12-31 18:00:00'), (0, 4, ''),
    (1, 0, '### Average Closing Prices ###'), (1, 9, ''),
    (2, 0, '### Total Dividends per Stock ###'), (2, 9, ''),
    (3, 0, '### Total Insider Transactions per Stock ###'), (3, 9, ''),
    (4, 0, '### Average Sentiment per Stock ###'), (4, 9, ''),
    (5, 0, '### Closing Price Trends Over Time ###'),
    (5, 1, 'This section shows the minimum and maximum prices, and trends for each stock.'), (5, 2, ''), (5, 9, ''),
    (6, 0, repeat('=', 50)), (6, 1, 'End of Report'), (6, 2, repeat('=', 50))
),
everything AS (
    SELECT section, slot, NULL::VARCHAR AS ticker, line FROM fixed
    UNION ALL SELECT section, 5, ticker, line FROM per_ticker 
)
SELECT (row_number() OVER (ORDER BY section, slot, ticker NULLS FIRST))::INTEGER AS line_no, line FROM everything
