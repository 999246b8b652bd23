-- The daily fact table, from the list of each day's last 30 prices.
-- uses: join_market_ohlc
WITH recent AS (
    SELECT *, list_reverse(
        list(price) OVER (PARTITION BY coin_id ORDER BY date ROWS 29 PRECEDING)
    ) AS newest_first
    FROM join_market_ohlc
), moves AS (
    SELECT *, [coalesce(newest_first[i] - newest_first[i + 1], 0) FOR i IN range(1, 15)] AS steps
    FROM recent
)
SELECT coin_id, date, price, market_cap, volume, open, high, low, close,
    list_avg(newest_first[:7]) AS avg_price_7d,
    list_avg(newest_first) AS avg_price_30d,
    CASE WHEN list_min(steps) < 0 THEN
        100 * list_sum([greatest(x, 0) FOR x IN steps]) / list_sum([abs(x) FOR x IN steps])
    END AS rsi_strength_14d,
    (high - low) / nullif(open, 0) AS intraday_range_pct,
    price - newest_first[8] AS price_momentum_7d,
    price / nullif(newest_first[8], 0) - 1 AS price_return_7d_pct
FROM moves
