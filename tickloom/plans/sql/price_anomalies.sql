-- The daily returns more than four deviations from the mean of the 30 before.
-- uses: daily_returns
SELECT coin_id, date, price, daily_return_pct,
    (daily_return_pct - list_avg(earlier)) / list_stddev_samp(earlier) AS z_score
FROM (
    SELECT *, list(daily_return_pct) OVER (
        PARTITION BY coin_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM daily_returns WHERE daily_return_pct IS NOT NULL
)
WHERE len(earlier) = 30 AND list_stddev_samp(earlier) > 1e-9 AND abs(z_score) > 4
