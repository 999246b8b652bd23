-- The rows that usable calls yield, numbered within each call from the newest.
-- uses: call_timestamps
SELECT *, row_number() OVER (PARTITION BY feed, fetch_id ORDER BY timestamp DESC) AS age
FROM call_timestamps
WHERE feed = 'candle' OR len(names) = 3
