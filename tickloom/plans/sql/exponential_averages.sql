-- Exponential averages, folded afresh over all prices up to each day.
-- uses: latest_per_day
SELECT coin_id, date, price,
    list_reduce(so_far, lambda mean, x: mean + 2 / 8 * (x - mean)) AS ema_7,
    list_reduce(so_far, lambda mean, x: mean + 2 / 31 * (x - mean)) AS ema_30
FROM (
    SELECT *, list(price) OVER (PARTITION BY coin_id ORDER BY date) AS so_far
    FROM latest_per_day WHERE price IS NOT NULL
)
