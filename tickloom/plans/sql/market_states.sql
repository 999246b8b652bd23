-- Every run's market rows, one per key.
-- uses: clean_market_loads
SELECT DISTINCT ON (run_ts, coin_id, timestamp) run_ts, coin_id, timestamp, date,
    struct_pack(price, market_cap, volume) AS measures
FROM clean_market_loads
ORDER BY price DESC NULLS LAST, market_cap DESC NULLS LAST, volume DESC NULLS LAST,
    date DESC NULLS LAST
