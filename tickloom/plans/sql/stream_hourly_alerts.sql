-- The daily alert rules applied to hourly bars.
-- uses: join_market_ohlc=hours_as_days, raise_alerts
SELECT coin_id, alert_date AS hour_ts, alert_type, alert_value, alert_level FROM raise_alerts
