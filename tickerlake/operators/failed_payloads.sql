-- Landed responses that cannot be used, with the reason.
WITH r AS (
    SELECT 'dividends' AS feed, * FROM (SELECT DISTINCT * FROM dividend_feed)
    UNION ALL SELECT 'insider', * FROM (SELECT DISTINCT * FROM insider_feed)
    UNION ALL SELECT 'news', * FROM (SELECT DISTINCT * FROM news_feed)
)
SELECT feed, symbol, fetched_at, page, status,
       CASE WHEN status >= 400 THEN 'status' WHEN body IS NULL THEN 'no_body' ELSE 'unparseable' END AS reason
FROM r WHERE status >= 400 OR body IS NULL OR NOT json_valid(body)
