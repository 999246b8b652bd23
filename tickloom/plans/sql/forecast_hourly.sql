-- Each coin's line with time-of-day effects, continued for 24 hours.
-- uses: points=hour_points, seasonal_lines
SELECT coin_id, epoch_ms((last_t + step) * 3600000) AS hour_ts,
    levels[hour(hour_ts)] + slope * step AS price_pred,
    price_pred - half_band AS price_pred_lower, price_pred + half_band AS price_pred_upper
FROM (SELECT *, unnest(range(1, 25)) AS step FROM seasonal_lines WHERE n >= 48 AND seasons = 24)
