-- The price indicators of the fact table.
-- uses: build_indicators
SELECT coin_id, date, price, avg_price_7d, avg_price_30d, rsi_strength_14d, price_momentum_7d,
    price_return_7d_pct
FROM build_indicators
