-- The daily ranges above the 95th percentile of the 90 before.
-- uses: stream_daily_candles
SELECT coin_id, date AS alert_date, intraday_range_pct AS alert_value,
    list_sort(earlier)[ceil(95 * len(earlier) / 100)::INTEGER] AS threshold
FROM (
    SELECT *, list(intraday_range_pct) OVER (
        PARTITION BY coin_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM stream_daily_candles WHERE intraday_range_pct IS NOT NULL
)
WHERE len(earlier) >= 30
    AND alert_value - threshold > 1e-9 * greatest(abs(alert_value), abs(threshold))
