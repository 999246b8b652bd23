-- The hourly bars of the distinct ticks.
-- uses: stream_ticks
SELECT date_trunc('hour', epoch_ms(t.timestamp)) AS hour_ts, max(t.timestamp) AS timestamp,
    arg_max(price, t.timestamp) AS price, arg_max(market_cap, t.timestamp) AS market_cap,
    coalesce(sum(volume), 0) AS volume, coin_id, epoch_ms(t.timestamp)::DATE AS date,
    count(*) AS tick_count
FROM stream_ticks AS t GROUP BY hour_ts, coin_id, date
