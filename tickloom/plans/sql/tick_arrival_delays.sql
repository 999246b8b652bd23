-- Ticks by the whole hours after which they first arrived.
-- uses: call_rows
SELECT delay_hours, count(*) AS tick_count, sum(copies)::BIGINT AS copy_count,
    count(*) FILTER (variants > 1) AS corrected_ticks
FROM (
    SELECT floor((min(fetched_at) - timestamp) / 3600000)::BIGINT AS delay_hours,
        count(*) AS copies, count(DISTINCT [price, market_cap, volume]) AS variants
    FROM call_rows WHERE feed = 'intraday' GROUP BY coin_id, timestamp
)
GROUP BY delay_hours
