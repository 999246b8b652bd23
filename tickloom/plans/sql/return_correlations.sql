-- The correlations among the 50 largest coins.
-- uses: daily_returns
WITH largest AS (
    SELECT coin_id
    FROM latest_per_day
    WHERE market_cap > 0 AND date = (SELECT max(date) FROM market_daily)
    ORDER BY market_cap DESC, coin_id LIMIT 50
), returns AS (
    SELECT coin_id, date, daily_return_pct AS change FROM daily_returns JOIN largest USING (coin_id)
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(a.change + b.change) AS shared_days,
    if(shared_days >= 10, nullif(corr(a.change, b.change), 'NaN'::DOUBLE), NULL) AS correlation
FROM returns AS a JOIN returns AS b ON a.date = b.date AND a.coin_id < b.coin_id
GROUP BY coin_a, coin_b
