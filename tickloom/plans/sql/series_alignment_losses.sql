-- The timestamps that only some series of a usable chart hold.
-- uses: call_timestamps
SELECT feed, fetch_id, timestamp, coin_id, 'prices' IN names AS has_price,
    'market_caps' IN names AS has_market_cap, 'total_volumes' IN names AS has_volume
FROM call_timestamps
WHERE feed != 'candle' AND len(names) < 3
