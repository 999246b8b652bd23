-- Whole-market figures per day.
-- uses: latest_per_day
SELECT date, count(*) AS coin_count, coalesce(sum(market_cap), 0) AS total_market_cap,
    coalesce(sum(volume), 0) AS total_volume,
    count(*) FILTER (price > earlier) AS rising, count(*) FILTER (price < earlier) AS falling,
    first(coin_id ORDER BY market_cap DESC, coin_id) FILTER (market_cap > 0) AS leader,
    max(market_cap) FILTER (market_cap > 0) / nullif(sum(market_cap), 0) AS leader_share
FROM (SELECT *, lag(price) OVER (PARTITION BY coin_id ORDER BY date) AS earlier FROM latest_per_day)
GROUP BY date
