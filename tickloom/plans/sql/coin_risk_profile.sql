-- Each coin's volatility, extremes and deepest drawdown.
-- uses: daily_returns
SELECT coin_id, count(daily_return_pct) AS return_count,
    stddev_samp(daily_return_pct) AS volatility, max(daily_return_pct) AS best_return,
    min(daily_return_pct) AS worst_return,
    max((peak - price) / peak) FILTER (peak > 0) AS max_drawdown
FROM (SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY date) AS peak FROM daily_returns)
GROUP BY coin_id
