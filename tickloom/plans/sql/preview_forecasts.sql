-- The first 50 rows of the forecast log.
SELECT coin_id, forecast_date, if(isnan(COLUMNS('^price_pred')), NULL, COLUMNS('^price_pred')),
    forecast_run_ts
FROM forecast_log ORDER BY coin_id, forecast_date, forecast_run_ts LIMIT 50
