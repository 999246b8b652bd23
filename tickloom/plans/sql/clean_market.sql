-- The market samples with NaN as null.
SELECT timestamp,
    if(isnan(COLUMNS('price|market_cap|volume')), NULL, COLUMNS('price|market_cap|volume')),
    coin_id, date
FROM market_daily
