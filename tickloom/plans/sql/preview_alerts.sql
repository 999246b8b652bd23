-- The first 50 rows of the alert log.
SELECT * FROM alert_log ORDER BY coin_id, alert_date, alert_type, alert_run_ts LIMIT 50
