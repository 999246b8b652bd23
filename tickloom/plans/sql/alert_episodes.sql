-- The latest run's alerts as stretches of consecutive days.
-- uses: latest_alerts
WITH marked AS (
    SELECT *, lag(alert_date) OVER days IS DISTINCT FROM alert_date - 1 AS starts
    FROM latest_alerts
    WINDOW days AS (PARTITION BY coin_id, alert_type ORDER BY alert_date)
), assigned AS (
    SELECT *, max(if(starts, alert_date, NULL))
        OVER (PARTITION BY coin_id, alert_type ORDER BY alert_date) AS start_date
    FROM marked
)
SELECT coin_id, alert_type, start_date, max(alert_date) AS end_date, count(*) AS day_count,
    if(alert_type = 'RSI_OVERSOLD', min(alert_value), max(alert_value)) AS peak_value
FROM assigned GROUP BY coin_id, alert_type, start_date
