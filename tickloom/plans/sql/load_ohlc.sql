-- The raw candle table as loaded from all candle responses.
-- uses: latest_call_rows
SELECT timestamp, candle[2] AS open, candle[3] AS high, candle[4] AS low, candle[5] AS close,
    coin_id, date
FROM latest_call_rows WHERE feed = 'candle'
