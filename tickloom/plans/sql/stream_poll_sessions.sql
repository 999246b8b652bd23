-- Each coin's successful calls, cut wherever two hours pass without one.
WITH marked AS (
    SELECT *, fetched_at - lag(fetched_at) OVER calls >= 7200000 AS breaks
    FROM (
        SELECT DISTINCT fetch_id, coin_id, fetched_at FROM intraday_payloads WHERE http_status = 200
    )
    WINDOW calls AS (PARTITION BY coin_id ORDER BY fetched_at)
)
SELECT coin_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    count(*) AS call_count
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY coin_id ORDER BY fetched_at) AS spell
    FROM marked
)
GROUP BY coin_id, spell
