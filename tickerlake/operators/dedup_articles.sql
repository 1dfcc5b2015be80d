-- Batch articles (English pages of each watched symbol's latest fetch) keeping each url's first occurrence.
WITH latest AS (
    SELECT symbol, max(fetched_at) AS fetched_at FROM news_feed
    WHERE symbol IN (SELECT ticker FROM watchlist) GROUP BY symbol
),
resp AS (SELECT DISTINCT f.* FROM news_feed f JOIN latest l USING (symbol, fetched_at) WHERE f.language = 'en'),
pages AS (
    SELECT symbol, fetched_at, page,
           status < 400 AND body IS NOT NULL AND json_valid(body) AS ok,
           CASE WHEN status < 400 AND body IS NOT NULL AND json_valid(body)
                THEN from_json(json_extract(body, '$.data'), '["JSON"]') END AS arts
    FROM resp
),
flagged AS (SELECT *, ok AND coalesce(len(arts), 0) > 0 AS usable FROM pages),
read AS (
    SELECT * FROM flagged
    QUALIFY usable AND coalesce(sum(usable::INTEGER) OVER (
        PARTITION BY symbol, fetched_at ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = page - 1
),
arts AS (SELECT symbol, fetched_at, page, unnest(arts) AS art, generate_subscripts(arts, 1) - 1 AS pos FROM read),
fresh AS (
    SELECT a.symbol AS ticker, o.ticker_ord, a.page, a.pos::INTEGER AS pos,
           CASE WHEN json_exists(art, '$.url') THEN art->>'url' ELSE 'No URL' END AS url,
           CASE WHEN json_exists(art, '$.title') THEN art->>'title' ELSE 'No Title' END AS title
    FROM arts a JOIN (SELECT ticker, min(ticker_ord) AS ticker_ord FROM watchlist GROUP BY ticker) o ON o.ticker = a.symbol
),
new AS (SELECT * FROM fresh WHERE url IS NULL OR url NOT IN (SELECT url FROM news WHERE url IS NOT NULL))
SELECT ticker, ticker_ord, page, pos, url, title FROM new
QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY ticker_ord, page, pos) = 1
