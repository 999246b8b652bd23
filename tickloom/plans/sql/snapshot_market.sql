-- Every version of every market row.
-- uses: states=market_states, state_versions
SELECT * FROM state_versions
