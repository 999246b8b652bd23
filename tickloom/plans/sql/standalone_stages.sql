-- The size of each table after each step, from the step at which each of its rows appears.
-- uses: raise_alerts
WITH steps (step, stage) AS (
    VALUES (1, 'alerts'), (2, 'transform'), (3, 'alerts'), (4, 'forecast')
), added (since, table_name, coin_id, size, stamp) AS (
    SELECT 0, 'forecasts', coin_id, 1, forecast_run_ts FROM forecast_log
    UNION ALL
    SELECT 0, 'alerts', coin_id, 1, alert_run_ts FROM alert_log
    UNION ALL
    SELECT 2, 'indicators', coin_id, 1, NULL FROM build_indicators
    UNION ALL
    SELECT 2, 'market_history', coin_id, 1, TIMESTAMP '2025-04-01 02:00:00'
    FROM market_daily GROUP BY coin_id, timestamp
    UNION ALL
    SELECT 2, 'ohlc_history', coin_id, 1, TIMESTAMP '2025-04-01 02:00:00'
    FROM ohlc GROUP BY coin_id, timestamp
    UNION ALL
    SELECT 3, 'alerts', coin_id, 1, TIMESTAMP '2025-04-01 03:00:00' FROM raise_alerts
    UNION ALL
    SELECT 4, 'forecasts', coin_id, 14, TIMESTAMP '2025-04-01 04:00:00'
    FROM build_indicators GROUP BY coin_id HAVING count(price) >= 10
    UNION ALL
    SELECT 0, unnest(['indicators', 'market_history', 'ohlc_history', 'forecasts', 'alerts']),
        NULL, 0, NULL
)
SELECT step, stage,
    stage != 'alerts' OR step > 2 AND EXISTS (FROM build_indicators) AS succeeded,
    table_name, sum(size)::BIGINT AS row_count, count(DISTINCT coin_id) AS coin_count,
    max(stamp) AS latest_run_ts
FROM steps JOIN added ON since <= step
GROUP BY step, stage, table_name
