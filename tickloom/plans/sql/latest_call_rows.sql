-- The last 730 rows of each coin's latest usable call, per feed.
-- uses: call_rows
SELECT *
FROM call_rows
SEMI JOIN (
    SELECT DISTINCT ON (feed, coin_id) feed, fetch_id
    FROM screened_calls WHERE fault IS NULL ORDER BY fetched_at DESC, fetch_id DESC
) USING (feed, fetch_id)
WHERE age <= 730
