-- One row per logged alert.
SELECT coin_id, alert_date, alert_type, arg_max(alert_value, alert_run_ts) AS alert_value,
    arg_max(alert_level, alert_run_ts) AS alert_level, min(alert_run_ts) AS first_run_ts,
    max(alert_run_ts) AS last_run_ts, count(DISTINCT alert_run_ts) AS run_count,
    max(alert_run_ts) = (SELECT max(alert_run_ts) FROM alert_log) AS is_current
FROM alert_log GROUP BY coin_id, alert_date, alert_type
