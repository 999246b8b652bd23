-- Every run's market days with their candles.
-- uses: clean_market_loads, clean_candle_loads
WITH samples AS (
    SELECT DISTINCT ON (run_ts, coin_id, date) run_ts, coin_id, date, price, market_cap, volume
    FROM clean_market_loads
    WHERE date IS NOT NULL
    ORDER BY timestamp DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST,
        volume DESC NULLS LAST
), candles AS (
    SELECT run_ts, coin_id, date,
        first(open ORDER BY timestamp, open DESC NULLS LAST) AS open,
        max(high) AS high,
        min(low) AS low,
        first(close ORDER BY timestamp DESC, close DESC NULLS LAST) AS close
    FROM clean_candle_loads
    GROUP BY run_ts, coin_id, date
)
SELECT * FROM samples LEFT JOIN candles USING (run_ts, coin_id, date)
