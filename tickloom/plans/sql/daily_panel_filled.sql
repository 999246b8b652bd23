-- Every calendar day of each coin with the last known price.
-- uses: latest_per_day
WITH priced AS (
    SELECT * FROM latest_per_day WHERE price IS NOT NULL
), calendar AS (
    SELECT coin_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM priced GROUP BY coin_id
)
SELECT c.coin_id, c.date, price, c.date - p.date AS age_days,
    avg(price) OVER (days ROWS 6 PRECEDING) AS avg_price_7d,
    avg(price) OVER (days ROWS 29 PRECEDING) AS avg_price_30d
FROM calendar AS c ASOF JOIN priced AS p ON c.coin_id = p.coin_id AND c.date >= p.date
WINDOW days AS (PARTITION BY c.coin_id ORDER BY c.date)
