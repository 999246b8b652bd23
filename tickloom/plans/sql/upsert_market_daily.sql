-- The stored samples merged with those of all usable charts.
-- uses: clean_market, call_rows
WITH stored AS (
    SELECT DISTINCT ON (coin_id, timestamp) coin_id, timestamp,
        struct_pack(price, market_cap, volume) AS old
    FROM clean_market
    ORDER BY price DESC NULLS LAST, market_cap DESC NULLS LAST, volume DESC NULLS LAST
), incoming AS (
    SELECT DISTINCT ON (coin_id, timestamp) coin_id, timestamp,
        struct_pack(price, market_cap, volume) AS new
    FROM call_rows WHERE feed = 'chart' ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT timestamp, unnest(coalesce(new, old)), coin_id, epoch_ms(timestamp)::DATE AS date,
    CASE WHEN old IS NULL THEN 'inserted'
         WHEN coalesce(new, old) IS DISTINCT FROM old THEN 'updated'
         ELSE 'kept'
    END AS outcome
FROM stored FULL JOIN incoming USING (coin_id, timestamp)
