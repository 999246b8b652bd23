-- The intraday calls of each hour by outcome.
-- uses: screened_calls
SELECT date_trunc('hour', epoch_ms(fetched_at)) AS hour_ts, count(*) AS call_count,
    count(*) - count(fault) AS usable_count,
    count(*) FILTER (http_status = 429) AS rate_limited_count,
    count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 429)) AS failed_count,
    count(fault) FILTER (http_status = 200) AS bad_body_count,
    count(DISTINCT coin_id) - count(DISTINCT coin_id) FILTER (fault IS NULL) AS coins_missed
FROM screened_calls WHERE feed = 'intraday' GROUP BY hour_ts
