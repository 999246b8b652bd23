-- The fact table over the days that have a candle.
-- uses: join_market_ohlc=days_with_candles, build_indicators
SELECT * FROM build_indicators
