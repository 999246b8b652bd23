-- Each day's ten gainers and ten losers.
-- uses: build_indicators
SELECT date, 'gainer' AS side,
    row_number() OVER (PARTITION BY date ORDER BY price_return_7d_pct DESC, coin_id)::INTEGER
        AS place,
    coin_id, price, price_return_7d_pct
FROM build_indicators WHERE price_return_7d_pct > 0 QUALIFY place <= 10
UNION ALL
SELECT date, 'loser',
    row_number() OVER (PARTITION BY date ORDER BY price_return_7d_pct, coin_id)::INTEGER AS place,
    coin_id, price, price_return_7d_pct
FROM build_indicators WHERE price_return_7d_pct < 0 QUALIFY place <= 10
