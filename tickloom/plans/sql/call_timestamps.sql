-- Per usable call and timestamp, the series that hold it and their values.
-- uses: screened_calls
SELECT feed, fetch_id, run_ts, coin_id, fetched_at, timestamp, epoch_ms(timestamp)::DATE AS date,
    list(name) AS names,
    max(numbers[2]) FILTER (name = 'prices') AS price,
    max(numbers[2]) FILTER (name = 'market_caps') AS market_cap,
    max(numbers[2]) FILTER (name = 'total_volumes') AS volume,
    first(numbers) FILTER (name = 'candles') AS candle
FROM screened_calls JOIN call_points USING (feed, fetch_id)
WHERE fault IS NULL
GROUP BY ALL
