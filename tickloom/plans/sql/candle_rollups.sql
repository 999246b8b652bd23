-- Candles per day, week and month.
-- uses: clean_candles
SELECT * EXCLUDE (candle_count), (high - low) / nullif(open, 0) AS range_pct, candle_count
FROM (
    SELECT coin_id, period, date_trunc(period, date)::DATE AS period_start,
        first(open ORDER BY timestamp, open DESC NULLS LAST) AS open,
        max(high) AS high,
        min(low) AS low,
        first(close ORDER BY timestamp DESC, close DESC NULLS LAST) AS close,
        count(DISTINCT timestamp) AS candle_count
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM clean_candles)
    WHERE date IS NOT NULL
    GROUP BY coin_id, period, period_start
)
