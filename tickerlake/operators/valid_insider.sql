-- Insider records that pass the checks, with absent fields defaulted to 0.
WITH resp AS (SELECT DISTINCT * FROM insider_feed),
ok AS (
    SELECT symbol, fetched_at, from_json(json_extract(body, '$.data'), '["JSON"]') AS arr
    FROM resp WHERE status < 400 AND body IS NOT NULL AND json_valid(body)
),
recs AS (
    SELECT symbol, fetched_at, unnest(arr) AS rec, generate_subscripts(arr, 1) - 1 AS pos FROM ok WHERE arr IS NOT NULL
),
conv AS (
    SELECT symbol, fetched_at, pos, rec,
           CASE WHEN regexp_full_match(rec->>'filingDate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN strftime(try_strptime(rec->>'filingDate', '%Y-%m-%d'), '%Y%m%d')::INTEGER END AS filing_date,
           CASE WHEN regexp_full_match(rec->>'transactionDate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN strftime(try_strptime(rec->>'transactionDate', '%Y-%m-%d'), '%Y%m%d')::INTEGER END AS transaction_date,
           CASE WHEN json_exists(rec, '$.transactionPrice')
                THEN trunc(try_cast(rec->>'transactionPrice' AS DOUBLE) * 100)::BIGINT ELSE 0 END AS price_cents,
           CASE WHEN json_exists(rec, '$.share') THEN try_cast(rec->>'share' AS BIGINT) ELSE 0 END AS share,
           CASE WHEN json_exists(rec, '$.change') THEN try_cast(rec->>'change' AS BIGINT) ELSE 0 END AS change
    FROM recs
)
SELECT symbol, fetched_at, pos::INTEGER AS pos, filing_date, transaction_date,
       price_cents AS transaction_price, share, change
FROM conv
WHERE coalesce(rec->>'filingDate', '') <> '' AND coalesce(rec->>'transactionDate', '') <> ''
  AND filing_date IS NOT NULL AND transaction_date IS NOT NULL AND price_cents IS NOT NULL
  AND NOT (json_exists(rec, '$.share') AND rec->>'share' IS NOT NULL AND share IS NULL)
  AND NOT (json_exists(rec, '$.change') AND rec->>'change' IS NOT NULL AND change IS NULL)
