-- Hourly bars in the shape of daily inputs, with the hour in place of the date and no candle.
-- uses: intraday_latest
SELECT coin_id, hour_ts AS date, price, market_cap, volume,
    NULL::DOUBLE AS open, NULL::DOUBLE AS high, NULL::DOUBLE AS low, NULL::DOUBLE AS close
FROM intraday_latest
