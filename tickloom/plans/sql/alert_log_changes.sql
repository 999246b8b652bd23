-- The alerts that are in a run or in the one before, but not in both.
WITH runs AS (
    SELECT alert_run_ts, lead(alert_run_ts) OVER (ORDER BY alert_run_ts) AS next_run
    FROM (SELECT DISTINCT alert_run_ts FROM alert_log)
), alerts AS (
    SELECT DISTINCT * FROM alert_log JOIN runs USING (alert_run_ts)
)
SELECT *
FROM (
    SELECT alert_run_ts, coin_id, alert_date, alert_type, 'raised' AS change_type, alert_value,
        alert_level
    FROM alerts
    UNION ALL
    SELECT next_run, coin_id, alert_date, alert_type, 'withdrawn', alert_value, alert_level
    FROM alerts WHERE next_run IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY alert_run_ts, coin_id, alert_date, alert_type) = 1
