-- Each candle's close beside the last price sample of the 24 hours up to it.
-- uses: clean_market, clean_candles
WITH closes AS (
    SELECT coin_id, timestamp, max(close) AS close FROM clean_candles GROUP BY coin_id, timestamp
), samples AS (
    SELECT coin_id, timestamp, max(price) AS sampled
    FROM clean_market WHERE price IS NOT NULL GROUP BY ALL
)
SELECT c.*, if(s.timestamp >= c.timestamp - 86400000, s.timestamp, NULL) AS sample_timestamp,
    if(sample_timestamp IS NULL, NULL, sampled) AS price,
    (close - price) / nullif(price, 0) AS deviation
FROM closes AS c
ASOF LEFT JOIN samples AS s ON c.coin_id = s.coin_id AND c.timestamp >= s.timestamp
