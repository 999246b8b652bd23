-- Hourly bars, and the daily sample of the days that have none.
-- uses: intraday_latest, latest_per_day
SELECT coin_id, timestamp, date, 'hourly' AS feed, price, market_cap FROM intraday_latest
UNION ALL
SELECT coin_id, timestamp, date, 'daily', price, market_cap
FROM latest_per_day ANTI JOIN intraday_latest USING (coin_id, date)
