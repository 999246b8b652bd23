-- The distinct alerts of the latest run.
SELECT DISTINCT * FROM alert_log WHERE alert_run_ts = (SELECT max(alert_run_ts) FROM alert_log)
