-- The rows of both raw tables after each daily run: those of the last run that yielded any.
-- uses: call_rows, daily_runs
WITH yielded AS (
    SELECT *
    FROM call_rows
    SEMI JOIN (
        SELECT DISTINCT ON (feed, run_ts, coin_id) feed, fetch_id
        FROM screened_calls WHERE fault IS NULL ORDER BY fetched_at DESC, fetch_id DESC
    ) USING (feed, fetch_id)
    WHERE age <= 730 AND feed != 'intraday'
)
SELECT r.run_ts, next_run, if(feed = 'chart', 'market_daily', 'ohlc') AS table_name,
    y.run_ts AS loaded_ts, coin_id, timestamp, date, price,
    coalesce(candle, [price, market_cap, volume]) AS measures
FROM daily_runs AS r JOIN yielded AS y ON y.run_ts <= r.run_ts
QUALIFY y.run_ts = max(y.run_ts) OVER (PARTITION BY r.run_ts, feed)
