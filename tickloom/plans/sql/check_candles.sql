-- The faults of each candle.
-- uses: clean_candles
SELECT coin_id, timestamp, fault, count(*) AS row_count
FROM (
    SELECT coin_id, timestamp, unnest([
        CASE WHEN open + high + low + close IS NULL THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'not_positive' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN open > high OR close > high OR open < low OR close < low THEN 'outside_range' END
    ]) AS fault
    FROM clean_candles
)
WHERE fault IS NOT NULL
GROUP BY ALL
