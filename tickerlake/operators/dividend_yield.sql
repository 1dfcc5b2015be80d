-- Distinct payouts of the year up to each ticker's latest dated close, over that close.
WITH last AS (
    SELECT stock_id, ticker, date AS close_date, close
    FROM stock_prices JOIN stocks USING (stock_id)
    WHERE date IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY date DESC, price_id DESC) = 1
), paid AS (
    SELECT stock_id, sum(dividend)::DOUBLE / 100 AS dollars
    FROM (SELECT DISTINCT stock_id, date, dividend FROM dividends) JOIN last USING (stock_id)
    WHERE date > close_date - 10000 AND date <= close_date
    GROUP BY stock_id
)
SELECT ticker, close_date, close, coalesce(dollars, 0.0) AS dividends_12m,
       CASE WHEN close <> 0 THEN coalesce(dollars, 0.0) / close END AS dividend_yield
FROM last LEFT JOIN paid USING (stock_id)
