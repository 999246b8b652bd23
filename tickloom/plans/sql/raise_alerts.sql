-- The alerts of every fact row: each rule names a value that must be above another.
-- uses: build_indicators
SELECT coin_id, alert_type, alert_value, alert_level, date AS alert_date,
    TIMESTAMP '2025-04-01 03:00:00' AS alert_run_ts
FROM build_indicators, LATERAL (VALUES
    ('RSI_OVERBOUGHT', 'warning', rsi_strength_14d, 70, rsi_strength_14d),
    ('RSI_OVERSOLD', 'info', 30, rsi_strength_14d, rsi_strength_14d),
    ('BULLISH_TREND', 'info', avg_price_7d, avg_price_30d, avg_price_7d - avg_price_30d),
    ('BEARISH_TREND', 'warning', avg_price_30d, avg_price_7d, avg_price_30d - avg_price_7d),
    ('HIGH_VOLATILITY', 'warning', intraday_range_pct, 0.05, intraday_range_pct)
) AS rules (alert_type, alert_level, above, below, alert_value)
WHERE above - below > 1e-9 * greatest(abs(above), abs(below))
