-- The market table after each daily run, with the run made part of the coin's id.
-- uses: ingested_states
SELECT timestamp, price, measures[2] AS market_cap, measures[3] AS volume,
    struct_pack(run_ts, coin := coin_id) AS coin_id, date
FROM ingested_states WHERE table_name = 'market_daily'
