-- Each coin's one-day returns against those of the leading coin.
-- uses: latest_per_day
WITH returns AS (
    SELECT day.coin_id, day.date, (day.price - eve.price) / eve.price AS change
    FROM latest_per_day AS day
    JOIN latest_per_day AS eve ON eve.coin_id = day.coin_id AND eve.date = day.date - 1
    WHERE day.price IS NOT NULL AND eve.price != 0
)
SELECT own.coin_id, count(*) AS shared_days,
    nullif(regr_slope(own.change, leader.change), 'NaN'::DOUBLE) AS beta,
    nullif(corr(own.change, leader.change), 'NaN'::DOUBLE) AS correlation
FROM returns AS own JOIN returns AS leader ON leader.date = own.date
WHERE leader.coin_id = 'zorvaquin'
GROUP BY own.coin_id HAVING shared_days >= 10
