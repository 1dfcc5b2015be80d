-- Stored insider trades per ticker and month: counts by direction and net shares changed.
SELECT s.ticker, (t.transaction_date // 100)::INTEGER AS month,
       count(*)::BIGINT AS n_trades,
       count(*) FILTER (WHERE t.change > 0)::BIGINT AS n_buys,
       count(*) FILTER (WHERE t.change < 0)::BIGINT AS n_sells,
       sum(t.change)::BIGINT AS net_change
FROM insider_transactions t JOIN stocks s ON t.stock_id = s.stock_id
WHERE t.transaction_date IS NOT NULL
GROUP BY s.ticker, (t.transaction_date // 100)
