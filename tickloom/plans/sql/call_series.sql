-- Whatever each call's body holds where a series belongs.
-- uses: calls
SELECT feed, fetch_id, 'candles' AS name, document AS series FROM calls WHERE feed = 'candle'
UNION ALL
SELECT feed, fetch_id, unnest(['prices', 'market_caps', 'total_volumes']),
    unnest(json_extract(document, ['$.prices', '$.market_caps', '$.total_volumes']))
FROM calls WHERE feed != 'candle'
