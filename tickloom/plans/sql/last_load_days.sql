-- The last run's market days with their candles.
-- uses: load_days
SELECT * EXCLUDE (run_ts) FROM load_days WHERE run_ts = (SELECT max(run_ts) FROM market_loads)
