-- Every call with its fault, which is null if it is usable.
-- uses: call_points
WITH shapes AS (
    SELECT feed, fetch_id, bool_or(json_type(series) NOT IN ('ARRAY', 'NULL')) AS bad_series
    FROM call_series GROUP BY ALL
), contents AS (
    SELECT feed, fetch_id, bool_or(NOT well_formed) AS bad_point,
        count(*) > count(DISTINCT (name, timestamp)) AS repeats
    FROM call_points GROUP BY ALL
)
SELECT calls.* EXCLUDE (document),
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed_call'
         WHEN json_type(document) IS DISTINCT FROM if(feed = 'candle', 'ARRAY', 'OBJECT')
            OR bad_series OR bad_point THEN 'malformed'
         WHEN repeats THEN 'repeated_timestamp'
    END AS fault
FROM calls LEFT JOIN shapes USING (feed, fetch_id) LEFT JOIN contents USING (feed, fetch_id)
