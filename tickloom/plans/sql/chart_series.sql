-- The charted columns of the first quarter of 2025.
-- uses: build_indicators
SELECT coin_id, date, price, avg_price_7d, avg_price_30d, rsi_strength_14d, open, high, low, close
FROM build_indicators WHERE date BETWEEN '2025-01-01' AND '2025-03-31'
