-- Actual prices and each coin's latest logged forecast.
-- uses: clean_forecasts, latest_per_day
SELECT coin_id, forecast_date AS date, 'forecast' AS kind, price_pred AS price,
    price_pred_lower AS price_lower, price_pred_upper AS price_upper, forecast_run_ts
FROM clean_forecasts
QUALIFY forecast_run_ts = max(forecast_run_ts) OVER (PARTITION BY coin_id)
UNION ALL
SELECT coin_id, date, 'actual', price, NULL, NULL, NULL FROM latest_per_day WHERE price IS NOT NULL
