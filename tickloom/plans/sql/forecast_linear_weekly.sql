-- Each coin's line with weekday effects, continued for 14 days.
-- uses: points=weekday_points, seasonal_lines
SELECT coin_id, DATE '1970-01-01' + (last_t + step)::INTEGER AS forecast_date,
    coalesce(levels[isodow(forecast_date)], mean_level) + slope * step AS price_pred,
    price_pred - half_band AS price_pred_lower, price_pred + half_band AS price_pred_upper
FROM (SELECT *, unnest(range(1, 15)) AS step FROM seasonal_lines WHERE n >= 10)
