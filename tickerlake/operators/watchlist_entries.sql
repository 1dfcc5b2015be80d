-- Distinct watchlist ticker texts with first position, entries, registration and load rank.
SELECT w.ticker, w.ticker_ord, w.n_entries,
       w.ticker IN (SELECT ticker FROM stocks) AS registered,
       row_number() OVER (ORDER BY w.ticker_ord)::BIGINT AS load_rank
FROM (SELECT ticker, min(ticker_ord) AS ticker_ord, count(*)::BIGINT AS n_entries FROM watchlist GROUP BY ticker) w
