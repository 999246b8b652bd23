-- The trend alerts that differ from the coin's trend alert before.
-- uses: raise_alerts
SELECT a.coin_id, date, lower(alert_type[:7]) AS direction, avg_price_7d, avg_price_30d
FROM raise_alerts AS a JOIN build_indicators AS f ON f.coin_id = a.coin_id AND date = alert_date
WHERE alert_type LIKE '%TREND'
QUALIFY alert_type != lag(alert_type) OVER (PARTITION BY a.coin_id ORDER BY date)
