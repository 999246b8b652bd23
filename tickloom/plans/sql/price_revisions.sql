-- Each coin's revisions between consecutive loads.
-- uses: market_transitions
SELECT coin_id, count(DISTINCT timestamp) AS sample_count,
    count(DISTINCT timestamp) FILTER (revised) AS revised_samples,
    count(*) FILTER (revised) AS revision_count,
    max(abs(new.price - old.price) / old.price) FILTER (revised AND old.price > 0)
        AS max_price_change
FROM (
    SELECT *, old IS NOT NULL AND new IS NOT NULL AND old IS DISTINCT FROM new AS revised
    FROM market_transitions
)
GROUP BY coin_id
