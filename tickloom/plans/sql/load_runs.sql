-- The runs of the market loads, numbered, each with its neighbours.
SELECT run_ts, row_number() OVER runs AS number, lag(run_ts) OVER runs AS previous_run,
    lead(run_ts) OVER runs AS next_run
FROM (SELECT DISTINCT run_ts FROM market_loads)
WINDOW runs AS (ORDER BY run_ts)
