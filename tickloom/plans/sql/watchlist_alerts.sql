-- The alerts of each listed coin's latest day.
-- uses: raise_alerts, list_entries
SELECT list_id, coin_id, alert_type, alert_date, alert_value, alert_level
FROM list_entries AS e JOIN raise_alerts USING (coin_id)
WHERE setting = 'coin_ids_ohlc'
    AND alert_date = (SELECT max(date) FROM market_daily WHERE coin_id = e.coin_id)
