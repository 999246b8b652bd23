-- The hourly log as loaded from all intraday responses.
-- uses: call_bars
SELECT * EXCLUDE (fetched_at, ticks) FROM call_bars
