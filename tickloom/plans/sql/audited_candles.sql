-- The candles of the load in force at noon on 2025-03-30.
-- uses: clean_candle_loads
SELECT * EXCLUDE (run_ts) FROM clean_candle_loads
WHERE run_ts = (SELECT max(run_ts) FROM market_loads WHERE run_ts <= '2025-03-30 12:00:00')
