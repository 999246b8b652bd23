-- The candles with NaN as null.
SELECT timestamp,
    if(isnan(COLUMNS('open|high|low|close')), NULL, COLUMNS('open|high|low|close')),
    coin_id, date
FROM ohlc
