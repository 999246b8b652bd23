-- The candles of every usable candle response.
-- uses: call_rows
SELECT fetch_id, coin_id, fetched_at, timestamp,
    candle[2] AS open, candle[3] AS high, candle[4] AS low, candle[5] AS close, date
FROM call_rows WHERE feed = 'candle'
