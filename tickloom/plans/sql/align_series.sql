-- The samples of every usable daily chart.
-- uses: call_rows
SELECT fetch_id, coin_id, fetched_at, timestamp, price, market_cap, volume, date
FROM call_rows WHERE feed = 'chart'
