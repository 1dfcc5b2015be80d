-- Each stocks row with each of its dividends, or one empty row.
SELECT s.stock_id, s.ticker, d.dividend_id, d.date, d.dividend
FROM stocks s LEFT JOIN dividends d ON s.stock_id = d.stock_id
