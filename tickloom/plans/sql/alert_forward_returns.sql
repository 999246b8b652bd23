-- The returns 1, 7 and 14 days after each type of alert.
-- uses: raise_alerts, latest_per_day
SELECT alert_type, horizon_days, count(*) AS alert_count, avg(change) AS mean_return,
    median(change) AS median_return, count(*) FILTER (change > 0) / count(*) AS share_up
FROM (
    SELECT alert_type, horizon_days, (later.price - day.price) / day.price AS change
    FROM (SELECT *, unnest([1, 7, 14]) AS horizon_days FROM raise_alerts) AS a
    JOIN latest_per_day AS day ON day.coin_id = a.coin_id AND day.date = alert_date
    JOIN latest_per_day AS later
        ON later.coin_id = a.coin_id AND later.date = alert_date + horizon_days
    WHERE day.price > 0 AND later.price IS NOT NULL
)
GROUP BY ALL
