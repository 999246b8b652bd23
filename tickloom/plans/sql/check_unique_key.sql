-- The repeated keys of both raw tables.
-- uses: clean_market, clean_candles
SELECT table_name, coin_id, timestamp, count(*) AS cnt, count(DISTINCT measures) AS variants
FROM (
    SELECT 'market_daily' AS table_name, coin_id, timestamp, [price, market_cap, volume] AS measures
    FROM clean_market
    UNION ALL
    SELECT 'ohlc', coin_id, timestamp, [open, high, low, close] FROM clean_candles
)
GROUP BY ALL HAVING cnt > 1
