-- The first 50 fact rows.
-- uses: build_indicators
SELECT * FROM build_indicators ORDER BY coin_id, date LIMIT 50
