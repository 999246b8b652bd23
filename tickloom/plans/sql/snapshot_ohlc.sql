-- Every version of every candle.
-- uses: states=candle_states, state_versions
SELECT * FROM state_versions
