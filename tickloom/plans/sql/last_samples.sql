-- The latest sample per coin and date, the null date included.
-- uses: clean_market
SELECT coin_id, date, timestamp, price, market_cap, volume
FROM clean_market
QUALIFY row_number() OVER (
    PARTITION BY coin_id, date
    ORDER BY timestamp DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST,
        volume DESC NULLS LAST
) = 1
