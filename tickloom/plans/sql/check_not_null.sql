-- The fact rows without a date or a price.
-- uses: last_samples
SELECT 'date' AS column_name, coin_id, date, timestamp FROM last_samples WHERE date IS NULL
UNION ALL
SELECT 'price', coin_id, date, timestamp FROM last_samples WHERE price IS NULL
