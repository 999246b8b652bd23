-- The stretches of filled days in the gap-free panel.
-- uses: daily_panel_filled
SELECT coin_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
    count(timestamp) AS null_price_days
FROM daily_panel_filled LEFT JOIN latest_per_day USING (coin_id, date)
WHERE age_days > 0
GROUP BY coin_id, date - age_days::INTEGER
