-- The inserts, updates and deletes between consecutive loads.
-- uses: market_transitions
SELECT run_ts, coin_id || '|' || timestamp AS business_key,
    CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    old.price AS old_price, old.market_cap AS old_market_cap, old.volume AS old_volume,
    new.price AS new_price, new.market_cap AS new_market_cap, new.volume AS new_volume
FROM market_transitions
WHERE old IS DISTINCT FROM new
