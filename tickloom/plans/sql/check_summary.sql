-- The number of failures of each assertion.
-- uses: check_not_null, check_unique_key, check_unique_column
SELECT *, failures != 0 AS should_warn, failures != 0 AS should_error
FROM (
    SELECT 'not_null_date', count(*) FROM check_not_null WHERE column_name = 'date'
    UNION ALL
    SELECT 'not_null_price', count(*) FROM check_not_null WHERE column_name = 'price'
    UNION ALL
    SELECT 'unique_coin_date', count(*)
    FROM (SELECT 1 FROM last_samples GROUP BY coin_id, date HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique_date', count(*) FROM check_unique_column
    UNION ALL
    SELECT 'unique_market_key', count(*) FROM check_unique_key WHERE table_name = 'market_daily'
    UNION ALL
    SELECT 'unique_ohlc_key', count(*) FROM check_unique_key WHERE table_name = 'ohlc'
) AS checks (check_name, failures)
