-- Each tick from the first call that brought it within 25 hours.
-- uses: call_rows
SELECT DISTINCT ON (coin_id, timestamp) coin_id, timestamp, price, market_cap, volume, fetched_at
FROM call_rows
WHERE feed = 'intraday' AND timestamp >= fetched_at - 25 * 3600000
ORDER BY fetched_at, fetch_id
