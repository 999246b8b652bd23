-- The market samples of every run with NaN as null.
SELECT run_ts, timestamp,
    if(isnan(COLUMNS('price|market_cap|volume')), NULL, COLUMNS('price|market_cap|volume')),
    coin_id, date
FROM market_loads
