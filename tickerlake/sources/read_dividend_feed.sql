-- One row per dividend record of each usable response, with order, date key and cents.
WITH resp AS (SELECT DISTINCT * FROM dividend_feed),
ok AS (
    SELECT symbol, fetched_at, from_json(json_extract(body, '$.historical'), '["JSON"]') AS arr
    FROM resp WHERE status < 400 AND body IS NOT NULL AND json_valid(body)
),
recs AS (
    SELECT symbol, fetched_at, unnest(arr) AS rec, generate_subscripts(arr, 1) - 1 AS pos FROM ok WHERE arr IS NOT NULL
)
SELECT symbol, fetched_at, pos::INTEGER AS pos,
       rec->>'date' AS date_text,
       CASE WHEN regexp_full_match(rec->>'date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN strftime(try_strptime(rec->>'date', '%Y-%m-%d'), '%Y%m%d')::INTEGER END AS date_key,
       rec->>'dividend' AS dividend_raw,
       trunc(try_cast(rec->>'dividend' AS DOUBLE) * 100)::BIGINT AS cents
FROM recs
