-- Each coin's autoregression on log changes, stepped forward day by day.
-- uses: latest_per_day
WITH changes AS (
    SELECT *, ln(price) - lag(ln(price)) OVER days AS later,
        lag(ln(price)) OVER days - lag(ln(price), 2) OVER days AS earlier
    FROM latest_per_day WHERE price > 0
    WINDOW days AS (PARTITION BY coin_id ORDER BY date)
), models AS (
    SELECT coin_id, max(date) AS last_date, arg_max(price, date) AS last_price,
        arg_max(later, date) AS last_change,
        if(
            max(earlier) - min(earlier) < 1e-9, 0,
            greatest(-0.99, least(0.99, regr_slope(later, earlier)))
        ) AS phi,
        regr_avgy(later, earlier) - phi * avg(earlier) AS drift
    FROM changes GROUP BY coin_id HAVING count(*) >= 10
), steps AS (
    SELECT *, list_reduce(
        list_resize([last_change], step + 1), lambda change, _: drift + phi * change
    ) AS change
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS step FROM models)
)
SELECT coin_id, last_date + step AS forecast_date,
    last_price * exp(sum(change) OVER (PARTITION BY coin_id ORDER BY step)) AS price_pred, phi
FROM steps
