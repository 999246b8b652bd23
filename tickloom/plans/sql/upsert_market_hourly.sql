-- The stored bars merged with those of all usable intraday calls.
-- uses: intraday_latest, call_bars
SELECT hour_ts, timestamp, price, market_cap, volume, coin_id, hour_ts::DATE AS date,
    CASE WHEN stored THEN 'kept'
         WHEN bool_or(stored) OVER (PARTITION BY coin_id, hour_ts) THEN 'updated'
         ELSE 'inserted'
    END AS outcome
FROM (
    SELECT *, true AS stored FROM intraday_latest
    UNION ALL BY NAME
    SELECT *, false AS stored FROM call_bars
)
QUALIFY row_number() OVER (
    PARTITION BY coin_id, hour_ts
    ORDER BY timestamp DESC, stored DESC, ticks DESC, fetched_at DESC, fetch_id DESC
) = 1
