-- The fact table of the leading coin.
-- uses: build_indicators
SELECT * FROM build_indicators WHERE coin_id = 'zorvaquin'
