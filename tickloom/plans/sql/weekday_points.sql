-- Daily prices by day number and weekday.
-- uses: latest_per_day
SELECT coin_id, date - DATE '1970-01-01' AS t, isodow(date) AS season, price
FROM latest_per_day WHERE price IS NOT NULL
