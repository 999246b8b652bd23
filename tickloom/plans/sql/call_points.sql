-- The points of every series, and whether each is well-formed.
-- uses: call_series
SELECT feed, fetch_id, name, try_cast(point ->> 0 AS BIGINT) AS timestamp,
    try_cast(point AS DOUBLE[]) AS numbers,
    coalesce(
        json_array_length(point) = if(feed = 'candle', 5, 2)
        AND json_type(point, '$[0]') IN ('BIGINT', 'UBIGINT')
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(point, '$[*]')),
        false
    ) AS well_formed
FROM (SELECT feed, fetch_id, name, unnest(json_extract(series, '$[*]')) AS point FROM call_series)
