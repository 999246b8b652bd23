-- Every run's candles, one per key.
-- uses: clean_candle_loads
SELECT DISTINCT ON (run_ts, coin_id, timestamp) run_ts, coin_id, timestamp, date,
    struct_pack(open, high, low, close) AS measures
FROM clean_candle_loads
ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
    date DESC NULLS LAST
