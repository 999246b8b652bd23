-- The hourly prices outside the band of the latest forecast made for their day before their hour.
-- uses: intraday_latest, clean_forecasts
SELECT b.coin_id, hour_ts, price, if(price < price_pred_lower, 'below', 'above') AS side,
    price_pred_lower, price_pred_upper, forecast_run_ts
FROM intraday_latest AS b
JOIN clean_forecasts AS f
    ON f.coin_id = b.coin_id AND forecast_date = date AND forecast_run_ts <= hour_ts
QUALIFY forecast_run_ts = max(forecast_run_ts) OVER (PARTITION BY b.coin_id, hour_ts)
    AND price_pred_lower + price_pred_upper IS NOT NULL
    AND (price < price_pred_lower OR price > price_pred_upper)
