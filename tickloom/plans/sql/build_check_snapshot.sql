-- Each load's check, and the tables after it, given that a failed load changes nothing.
-- uses: market_states, candle_states
WITH checked AS (
    SELECT run_ts, count(*) AS built_rows, count(*) - count(date) AS null_dates
    FROM (SELECT DISTINCT run_ts, coin_id, date FROM market_loads)
    GROUP BY run_ts
), sound AS (
    SELECT run_ts, built_rows, lead(run_ts) OVER (ORDER BY run_ts) AS next_run
    FROM checked WHERE null_dates = 0
), applied AS (
    SELECT kind, coin_id, timestamp, measures, run_ts, next_run
    FROM (
        SELECT 'market' AS kind, * REPLACE (measures::VARCHAR AS measures) FROM market_states
        UNION ALL
        SELECT 'ohlc', * REPLACE (measures::VARCHAR AS measures) FROM candle_states
    ) JOIN sound USING (run_ts)
), opened AS (
    SELECT * EXCLUDE (next_run) FROM applied EXCEPT SELECT * EXCLUDE (run_ts) FROM applied
)
SELECT c.run_ts, c.built_rows, null_dates, 0::BIGINT AS repeated_keys, null_dates = 0 AS passed,
    coalesce(s.built_rows, 0) AS published_rows,
    (SELECT count(*) FROM opened WHERE kind = 'market' AND run_ts <= s.run_ts) AS market_versions,
    (SELECT count(*) FROM applied WHERE kind = 'market' AND run_ts = s.run_ts) AS market_open,
    (SELECT count(*) FROM opened WHERE kind = 'ohlc' AND run_ts <= s.run_ts) AS ohlc_versions,
    (SELECT count(*) FROM applied WHERE kind = 'ohlc' AND run_ts = s.run_ts) AS ohlc_open
FROM checked AS c ASOF LEFT JOIN sound AS s ON c.run_ts >= s.run_ts
