-- The raw market table as loaded from all chart responses.
-- uses: latest_call_rows
SELECT timestamp, price, market_cap, volume, coin_id, date
FROM latest_call_rows WHERE feed = 'chart'
