-- The size of every daily table after each run: some are replaced, and the others add up.
-- uses: clean_market=ingested_market, clean_candles=ingested_candles, raise_alerts
WITH versions AS (
    SELECT run_ts, table_name, coin_id, timestamp, measures FROM ingested_states
    EXCEPT
    SELECT next_run, table_name, coin_id, timestamp, measures FROM ingested_states
), added AS (
    SELECT run_ts, if(table_name = 'ohlc', 'ohlc_history', 'market_history') AS table_name, coin_id,
        1 AS size
    FROM versions
    UNION ALL
    SELECT coin_id.run_ts, 'alerts', coin_id.coin, 1 FROM raise_alerts
    UNION ALL
    SELECT coin_id.run_ts, 'forecasts', coin_id.coin, 14
    FROM build_indicators GROUP BY coin_id HAVING count(price) >= 10
), stored AS (
    SELECT r.run_ts, table_name, coin_id, size
    FROM daily_runs AS r JOIN added ON added.run_ts <= r.run_ts
    UNION ALL
    SELECT run_ts, table_name, coin_id, 1 FROM ingested_states
    UNION ALL
    SELECT coin_id.run_ts, 'indicators', coin_id.coin, 1 FROM build_indicators
    UNION ALL
    SELECT run_ts, unnest([
        'market_daily', 'ohlc', 'indicators', 'market_history', 'ohlc_history', 'forecasts',
        'alerts'
    ]), NULL, 0
    FROM daily_runs
)
SELECT run_ts, table_name, sum(size)::BIGINT AS row_count, count(DISTINCT coin_id) AS coin_count
FROM stored GROUP BY run_ts, table_name
