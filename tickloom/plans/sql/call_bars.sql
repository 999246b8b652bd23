-- The hourly bars of each usable intraday call.
-- uses: call_rows
SELECT fetch_id, date_trunc('hour', epoch_ms(t.timestamp)) AS hour_ts,
    max(t.timestamp) AS timestamp, arg_max(price, t.timestamp) AS price,
    arg_max(market_cap, t.timestamp) AS market_cap, coalesce(sum(volume), 0) AS volume,
    coin_id, date, fetched_at, count(*) AS ticks
FROM call_rows AS t
WHERE feed = 'intraday'
GROUP BY fetch_id, hour_ts, coin_id, date, fetched_at
