-- The runs of either daily feed, each with the next.
SELECT run_ts, lead(run_ts) OVER (ORDER BY run_ts) AS next_run
FROM (SELECT run_ts FROM chart_payloads UNION SELECT run_ts FROM candle_payloads)
