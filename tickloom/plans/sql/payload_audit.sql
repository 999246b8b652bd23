-- The verdict on every call.
-- uses: call_rows
SELECT feed, fetch_id, coin_id, deliveries,
    coalesce(fault, if(yielded IS NULL, 'no_rows', 'ok')) AS verdict,
    CASE WHEN fault IS NULL THEN coalesce(yielded, 0) END AS row_count
FROM screened_calls
LEFT JOIN (SELECT feed, fetch_id, count(*) AS yielded FROM call_rows GROUP BY ALL)
    USING (feed, fetch_id)
