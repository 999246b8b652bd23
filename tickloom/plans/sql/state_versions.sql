-- The versions of the rows in a table called states: each lasts while its run's successors agree.
WITH runs AS (
    SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS number
    FROM (SELECT DISTINCT run_ts FROM states)
), spells AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY coin_id, timestamp, measures ORDER BY number
    ) AS spell
    FROM states JOIN runs USING (run_ts)
), versions AS (
    SELECT coin_id, timestamp, measures, first(date ORDER BY number) AS date,
        min(run_ts) AS valid_from, max(number) + 1 AS closing
    FROM spells
    GROUP BY coin_id, timestamp, measures, spell
)
SELECT timestamp, measures.*, coin_id, date, coin_id || '|' || timestamp AS business_key,
    valid_from AS updated_at, valid_from, runs.run_ts AS valid_to,
    md5(business_key || '|' || valid_from) AS scd_id
FROM versions LEFT JOIN runs ON runs.number = versions.closing
