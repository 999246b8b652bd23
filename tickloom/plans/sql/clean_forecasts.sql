-- The distinct logged forecasts with NaN as null.
SELECT DISTINCT coin_id, forecast_date,
    if(isnan(COLUMNS('^price_pred')), NULL, COLUMNS('^price_pred')),
    forecast_run_ts
FROM forecast_log
