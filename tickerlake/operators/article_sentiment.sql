-- Each read article scored as the mean of its entities' scores; a null or non-numeric score rejects it.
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
scored AS (
    SELECT symbol, fetched_at, page, pos,
           list_filter(coalesce(from_json(json_extract(art, '$.entities'), '["JSON"]'), []),
                       lambda e: json_exists(e, '$.sentiment_score')) AS s
    FROM arts
),
checked AS (
    SELECT *, len(list_filter(s, lambda e: try_cast(json_extract_string(e, '$.sentiment_score') AS DOUBLE) IS NULL)) > 0 AS bad
    FROM scored
)
SELECT symbol, fetched_at, page, pos::INTEGER AS pos,
       CASE WHEN bad THEN NULL WHEN len(s) = 0 THEN 0.0
            ELSE list_sum(list_transform(s, lambda e: json_extract_string(e, '$.sentiment_score')::DOUBLE)) / len(s) END
           AS sentiment,
       bad AS rejected
FROM checked
