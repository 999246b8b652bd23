-- The latest run's alerts per coin, type and level.
-- uses: latest_alerts
SELECT coin_id, alert_type, alert_level, count(DISTINCT alert_date) AS alert_count,
    max(alert_date) AS latest_alert_date, arg_max(alert_value, alert_date) AS latest_alert_value,
    alert_run_ts
FROM latest_alerts GROUP BY ALL
