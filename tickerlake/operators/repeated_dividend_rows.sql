-- Stored dividends appended more than once, with the cents they add.
SELECT g.stock_id, s.ticker, g.date, g.dividend, g.copies, ((g.copies - 1) * g.dividend)::BIGINT AS excess_cents
FROM (
    SELECT stock_id, date, dividend, count(*)::BIGINT AS copies
    FROM dividends
    WHERE stock_id IS NOT NULL AND date IS NOT NULL AND dividend IS NOT NULL
    GROUP BY stock_id, date, dividend HAVING count(*) >= 2
) g LEFT JOIN stocks s ON s.stock_id = g.stock_id
