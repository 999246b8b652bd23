-- The most complete copy of each hourly bar.
SELECT DISTINCT ON (coin_id, hour_ts) *
FROM (
    SELECT hour_ts, timestamp,
        if(isnan(COLUMNS('price|market_cap|volume')), NULL, COLUMNS('price|market_cap|volume')),
        coin_id, date
    FROM market_hourly
)
ORDER BY timestamp DESC, volume DESC NULLS LAST, price DESC NULLS LAST, market_cap DESC NULLS LAST
