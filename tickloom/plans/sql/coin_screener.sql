-- Each coin's newest fact row and its rank by cap.
-- uses: build_indicators
SELECT *, CASE WHEN days_behind = 0 AND market_cap > 0 THEN
    rank() OVER (PARTITION BY days_behind ORDER BY market_cap DESC NULLS LAST)
END AS cap_rank
FROM (
    SELECT coin_id, date, price, market_cap, rsi_strength_14d, intraday_range_pct,
        price_return_7d_pct, max(date) OVER () - date AS days_behind
    FROM build_indicators
    QUALIFY date = max(date) OVER (PARTITION BY coin_id)
)
