-- Read articles whose url equals no stored url; null urls pass.
WITH resp AS (SELECT DISTINCT * FROM news_feed WHERE language = 'en'),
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
articles AS (
    SELECT symbol, fetched_at, page, pos::INTEGER AS pos,
           CASE WHEN json_exists(art, '$.url') THEN art->>'url' ELSE 'No URL' END AS url,
           CASE WHEN json_exists(art, '$.title') THEN art->>'title' ELSE 'No Title' END AS title
    FROM arts
)
SELECT symbol, fetched_at, page, pos, url, title FROM articles
WHERE url IS NULL OR url NOT IN (SELECT url FROM news WHERE url IS NOT NULL)
