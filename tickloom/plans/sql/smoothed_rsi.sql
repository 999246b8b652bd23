-- Wilder's RSI, folded afresh over all changes up to each day.
-- uses: latest_per_day
WITH changes AS (
    SELECT coin_id, date, price - lag(price) OVER (PARTITION BY coin_id ORDER BY date) AS change
    FROM latest_per_day WHERE price IS NOT NULL
), so_far AS (
    SELECT coin_id, date, list(greatest(change, 0)) OVER days AS gains,
        list(greatest(-change, 0)) OVER days AS losses
    FROM changes
    WINDOW days AS (PARTITION BY coin_id ORDER BY date)
)
SELECT coin_id, date,
    CASE WHEN len(gains) >= 15 THEN
        list_reduce([list_avg(gains[2:15])] || gains[16:], lambda mean, x: (13 * mean + x) / 14)
    END AS avg_gain,
    CASE WHEN len(losses) >= 15 THEN
        list_reduce([list_avg(losses[2:15])] || losses[16:], lambda mean, x: (13 * mean + x) / 14)
    END AS avg_loss,
    100 * avg_gain / (avg_gain + nullif(avg_loss, 0)) AS rsi
FROM so_far
