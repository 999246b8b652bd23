-- The candles of every run with NaN as null.
SELECT run_ts, timestamp,
    if(isnan(COLUMNS('open|high|low|close')), NULL, COLUMNS('open|high|low|close')),
    coin_id, date
FROM ohlc_loads
