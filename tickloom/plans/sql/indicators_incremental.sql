-- The last run's fact table, built afresh, and the last run that brought each day as it is.
-- uses: join_market_ohlc=last_load_days, build_indicators, load_runs
WITH novel AS (
    SELECT * FROM load_days
    EXCEPT
    SELECT next_run, load_days.* EXCLUDE (run_ts) FROM load_days JOIN load_runs USING (run_ts)
)
SELECT *
FROM build_indicators
JOIN (SELECT coin_id, date, max(run_ts) AS inputs_changed_ts FROM novel GROUP BY ALL)
    USING (coin_id, date)
