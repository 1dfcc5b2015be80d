-- First six valid records per feed, symbol and response.
WITH d AS (SELECT DISTINCT * FROM dividend_feed),
dr AS (
    SELECT symbol, fetched_at, unnest(arr) AS rec, generate_subscripts(arr, 1) - 1 AS pos
    FROM (SELECT symbol, fetched_at, from_json(json_extract(body, '$.historical'), '["JSON"]') AS arr
          FROM d WHERE status < 400 AND body IS NOT NULL AND json_valid(body)) WHERE arr IS NOT NULL
),
dv AS (
    SELECT 'dividends' AS feed, symbol, fetched_at, pos FROM dr
    WHERE coalesce(rec->>'date', '') <> '' AND rec->>'dividend' IS NOT NULL
      AND regexp_full_match(rec->>'date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(rec->>'date', '%Y-%m-%d') IS NOT NULL
      AND trunc(try_cast(rec->>'dividend' AS DOUBLE) * 100)::BIGINT IS NOT NULL
),
i AS (SELECT DISTINCT * FROM insider_feed),
ir AS (
    SELECT symbol, fetched_at, unnest(arr) AS rec, generate_subscripts(arr, 1) - 1 AS pos
    FROM (SELECT symbol, fetched_at, from_json(json_extract(body, '$.data'), '["JSON"]') AS arr
          FROM i WHERE status < 400 AND body IS NOT NULL AND json_valid(body)) WHERE arr IS NOT NULL
),
iv AS (
    SELECT 'insider' AS feed, symbol, fetched_at, pos FROM ir
    WHERE coalesce(rec->>'filingDate', '') <> '' AND coalesce(rec->>'transactionDate', '') <> ''
      AND regexp_full_match(rec->>'filingDate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND regexp_full_match(rec->>'transactionDate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(rec->>'filingDate', '%Y-%m-%d') IS NOT NULL
      AND try_strptime(rec->>'transactionDate', '%Y-%m-%d') IS NOT NULL
      AND (NOT json_exists(rec, '$.transactionPrice')
           OR trunc(try_cast(rec->>'transactionPrice' AS DOUBLE) * 100)::BIGINT IS NOT NULL)
      AND NOT (json_exists(rec, '$.share') AND rec->>'share' IS NOT NULL AND try_cast(rec->>'share' AS BIGINT) IS NULL)
      AND NOT (json_exists(rec, '$.change') AND rec->>'change' IS NOT NULL AND try_cast(rec->>'change' AS BIGINT) IS NULL)
)
SELECT feed, symbol, fetched_at, pos::INTEGER AS pos, rank::INTEGER AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, symbol, fetched_at ORDER BY pos) AS rank
    FROM (SELECT * FROM dv UNION ALL SELECT * FROM iv)
) WHERE rank <= 6
