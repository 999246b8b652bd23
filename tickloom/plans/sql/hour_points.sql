-- Hourly prices by hour number and hour of the day.
-- uses: intraday_latest
SELECT coin_id, epoch_ms(hour_ts) // 3600000 AS t, hour(hour_ts) AS season, price
FROM intraday_latest WHERE price IS NOT NULL
