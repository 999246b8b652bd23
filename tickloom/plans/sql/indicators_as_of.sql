-- The fact table of the loads in force at noon on 2025-03-30.
-- uses: clean_market=audited_market, clean_candles=audited_candles, build_indicators
SELECT * FROM build_indicators
