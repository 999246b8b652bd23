-- The distinct entries of each coin list.
SELECT list_id, regexp_replace(entry, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS coin_id, setting,
    count(*) AS mentions
FROM (SELECT *, unnest(string_split(coin_csv, ',')) AS entry FROM coin_lists)
WHERE coin_id != ''
GROUP BY ALL
