-- Every logged alert with its day's price in the load then in force and in the last load.
-- uses: load_days
WITH alerts AS (
    SELECT DISTINCT coin_id, alert_date, alert_type, alert_run_ts,
        (SELECT max(run_ts) FROM market_loads WHERE run_ts <= alert_run_ts) AS known_run_ts
    FROM alert_log
), latest AS (
    SELECT * FROM load_days WHERE run_ts = (SELECT max(run_ts) FROM market_loads)
)
SELECT a.*, known.price AS price_then, latest.price AS price_now,
    known.price IS DISTINCT FROM latest.price AS restated
FROM alerts AS a
LEFT JOIN load_days AS known
    ON known.coin_id = a.coin_id AND known.date = alert_date AND known.run_ts = known_run_ts
LEFT JOIN latest ON latest.coin_id = a.coin_id AND latest.date = alert_date
