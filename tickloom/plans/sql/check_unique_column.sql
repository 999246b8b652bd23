-- The dates that several coins have.
SELECT date AS unique_field, count(DISTINCT coin_id) AS n_records
FROM market_daily WHERE date IS NOT NULL GROUP BY date HAVING n_records > 1
