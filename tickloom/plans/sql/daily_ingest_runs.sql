-- What each daily run left in both raw tables.
-- uses: ingested_states
WITH lost AS (
    SELECT next_run AS run_ts, table_name, coin_id FROM ingested_states
    EXCEPT
    SELECT run_ts, table_name, coin_id FROM ingested_states
), sizes AS (
    SELECT run_ts, table_name, coalesce(max(loaded_ts) = run_ts, false) AS replaced,
        count(coin_id) AS row_count, count(DISTINCT coin_id) AS coin_count,
        max(timestamp) AS newest_timestamp
    FROM (SELECT run_ts, unnest(['market_daily', 'ohlc']) AS table_name FROM daily_runs)
    LEFT JOIN ingested_states USING (run_ts, table_name)
    GROUP BY run_ts, table_name
)
SELECT sizes.*, count(lost.coin_id) AS coins_lost
FROM sizes LEFT JOIN lost USING (run_ts, table_name)
GROUP BY ALL
