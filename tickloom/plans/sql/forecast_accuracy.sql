-- The errors of logged forecasts per coin and days ahead.
-- uses: clean_forecasts, latest_per_day
SELECT f.coin_id, horizon_days, count(*) AS scored_count, avg(abs(price_pred - price)) AS mae,
    avg(abs(price_pred - price) / price) AS mape,
    avg((price BETWEEN price_pred_lower AND price_pred_upper)::INTEGER)
        FILTER (price_pred_lower IS NOT NULL AND price_pred_upper IS NOT NULL) AS coverage
FROM (
    SELECT *, (
        forecast_date - min(forecast_date) OVER (PARTITION BY coin_id, forecast_run_ts) + 1
    )::INTEGER AS horizon_days
    FROM clean_forecasts
) AS f
JOIN latest_per_day AS d ON d.coin_id = f.coin_id AND date = forecast_date
WHERE price_pred IS NOT NULL AND price > 0
GROUP BY ALL
