-- The market days that have a candle.
-- uses: latest_per_day, daily_candles
SELECT * EXCLUDE (timestamp) FROM latest_per_day JOIN daily_candles USING (coin_id, date)
