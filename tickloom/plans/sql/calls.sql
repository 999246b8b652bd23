-- The distinct calls of all feeds, with the body as JSON where it is valid.
SELECT feed, fetch_id, run_ts, coin_id, fetched_at, http_status,
    CASE WHEN json_valid(body) THEN body::JSON END AS document, count(*) AS deliveries
FROM (
    SELECT 'chart' AS feed, * FROM chart_payloads
    UNION ALL SELECT 'candle', * FROM candle_payloads
    UNION ALL SELECT 'intraday', * FROM intraday_payloads
)
GROUP BY ALL
