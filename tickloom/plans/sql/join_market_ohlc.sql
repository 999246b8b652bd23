-- Every market day with its candle, if it has one.
-- uses: latest_per_day, daily_candles
SELECT * EXCLUDE (timestamp) FROM latest_per_day LEFT JOIN daily_candles USING (coin_id, date)
