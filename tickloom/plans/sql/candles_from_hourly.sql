-- Daily candles made of hourly prices.
-- uses: intraday_latest
SELECT coin_id, date, open, high, low, close, (high - low) / nullif(open, 0) AS intraday_range_pct,
    bar_count,
    EXISTS (FROM ohlc WHERE ohlc.coin_id = d.coin_id AND ohlc.date = d.date) AS has_feed_candle
FROM (
    SELECT coin_id, date, first(price ORDER BY hour_ts) AS open, max(price) AS high,
        min(price) AS low, last(price ORDER BY hour_ts) AS close, count(*) AS bar_count
    FROM intraday_latest WHERE price IS NOT NULL GROUP BY ALL
) AS d
