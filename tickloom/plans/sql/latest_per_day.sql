-- The latest sample of each coin's days.
-- uses: last_samples
SELECT * FROM last_samples WHERE date IS NOT NULL
