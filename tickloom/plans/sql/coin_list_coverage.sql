-- Each list entry with its days of samples and of candles.
-- uses: list_entries
SELECT *,
    (SELECT count(DISTINCT date) FROM market_daily WHERE coin_id = e.coin_id) AS market_days,
    (SELECT count(DISTINCT date) FROM ohlc WHERE coin_id = e.coin_id) AS candle_days
FROM list_entries AS e
