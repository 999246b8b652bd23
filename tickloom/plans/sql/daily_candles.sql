-- One candle per coin and day.
-- uses: clean_candles
SELECT coin_id, date,
    first(open ORDER BY timestamp, open DESC NULLS LAST) AS open,
    max(high) AS high,
    min(low) AS low,
    first(close ORDER BY timestamp DESC, close DESC NULLS LAST) AS close
FROM clean_candles
WHERE date IS NOT NULL
GROUP BY coin_id, date
