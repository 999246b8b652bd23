-- Each coin's lag in each raw table.
WITH newest AS (
    SELECT coin_id, table_name, max(timestamp) AS newest_timestamp
    FROM (
        SELECT coin_id, 'market_daily' AS table_name, timestamp FROM market_daily
        UNION ALL SELECT coin_id, 'ohlc', timestamp FROM ohlc
        UNION ALL SELECT coin_id, 'market_hourly', timestamp FROM market_hourly
    )
    GROUP BY ALL
)
SELECT coin_id, table_name, newest_timestamp,
    max(newest_timestamp) OVER (PARTITION BY table_name) - newest_timestamp AS lag_ms,
    lag_ms // if(table_name = 'market_hourly', 3600000, 86400000) AS missed_runs
FROM (
    SELECT DISTINCT coin_id, unnest(['market_daily', 'ohlc', 'market_hourly']) AS table_name
    FROM newest
)
LEFT JOIN newest USING (coin_id, table_name)
