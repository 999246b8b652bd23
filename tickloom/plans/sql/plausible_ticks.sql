-- Each tick from the first call that brought it at most 25 hours late and one hour early.
-- uses: call_rows
SELECT DISTINCT ON (coin_id, timestamp) coin_id, timestamp, price, market_cap, volume
FROM call_rows
WHERE feed = 'intraday' AND fetched_at - timestamp BETWEEN -3600000 AND 25 * 3600000
ORDER BY fetched_at, fetch_id
