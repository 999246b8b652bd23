-- The change from each daily price to the next.
-- uses: latest_per_day
SELECT coin_id, date, price, lag(price) OVER (PARTITION BY coin_id ORDER BY date) AS previous_price,
    (price - previous_price) / nullif(previous_price, 0) AS daily_return_pct,
    if(price > previous_price, price - previous_price, 0) AS gain,
    if(price < previous_price, previous_price - price, 0) AS loss
FROM latest_per_day
