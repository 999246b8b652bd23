-- Each market key's measures in a run and in the run before; null where a run lacks the key.
-- uses: market_states, load_runs
SELECT run_ts, coin_id, timestamp, earlier.measures AS old, later.measures AS new
FROM (
    SELECT next_run AS run_ts, coin_id, timestamp, measures
    FROM market_states JOIN load_runs USING (run_ts)
    WHERE next_run IS NOT NULL
) AS earlier
FULL JOIN market_states AS later USING (run_ts, coin_id, timestamp)
