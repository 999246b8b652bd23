-- The candle table after each daily run, with the run made part of the coin's id.
-- uses: ingested_states
SELECT timestamp, measures[2] AS open, measures[3] AS high, measures[4] AS low,
    measures[5] AS close, struct_pack(run_ts, coin := coin_id) AS coin_id, date
FROM ingested_states WHERE table_name = 'ohlc'
