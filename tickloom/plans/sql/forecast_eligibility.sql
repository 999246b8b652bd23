-- Whether each coin gets a forecast.
-- uses: latest_per_day
SELECT coin_id,
    CASE WHEN days = 0 THEN 'no_rows' WHEN priced_days < 10 THEN 'too_short' ELSE 'eligible' END
        AS status,
    priced_days, last_priced_date,
    if(priced_days >= 10, last_priced_date + 1, NULL) AS first_forecast_date,
    if(priced_days >= 10, last_priced_date + 14, NULL) AS last_forecast_date
FROM (
    SELECT coin_id, count(date) AS days, count(price) AS priced_days,
        max(date) FILTER (price IS NOT NULL) AS last_priced_date
    FROM (SELECT coin_id FROM market_daily UNION SELECT coin_id FROM ohlc)
    LEFT JOIN latest_per_day USING (coin_id)
    GROUP BY coin_id
)
