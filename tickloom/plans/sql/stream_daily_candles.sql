-- Daily candles with their range and volatility flag.
-- uses: daily_candles
SELECT *, (high - low) / nullif(open, 0) AS intraday_range_pct,
    coalesce(intraday_range_pct - 0.05 > 1e-9 * intraday_range_pct, false) AS high_volatility
FROM daily_candles
