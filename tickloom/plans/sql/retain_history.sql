-- Each coin's last 730 market rows.
-- uses: clean_market
SELECT *
FROM clean_market
QUALIFY row_number() OVER (
    PARTITION BY coin_id
    ORDER BY timestamp DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST,
        volume DESC NULLS LAST, date DESC NULLS LAST
) <= 730
