-- Each coin's newest quote and its change within the same call.
-- uses: call_rows
WITH quotes AS (
    SELECT *, first(price) OVER (
        PARTITION BY fetch_id ORDER BY timestamp RANGE 86400000 PRECEDING
    ) AS base
    FROM call_rows WHERE feed = 'intraday' AND price IS NOT NULL
)
SELECT DISTINCT ON (coin_id) coin_id, timestamp, price, market_cap, volume,
    (price - base) / nullif(base, 0) AS change_24h
FROM quotes ORDER BY timestamp DESC, fetched_at DESC, fetch_id DESC
