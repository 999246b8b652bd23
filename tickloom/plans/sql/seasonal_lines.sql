-- Least-squares lines with an intercept per season through a table called points.
WITH centred AS (
    SELECT *, t - avg(t) OVER seasons AS dt, price - avg(price) OVER seasons AS dp
    FROM points
    WINDOW seasons AS (PARTITION BY coin_id, season)
), sloped AS (
    SELECT *, sum(dt * dp) OVER coins / sum(dt * dt) OVER coins AS slope,
        max(t) OVER coins AS last_t
    FROM centred
    WINDOW coins AS (PARTITION BY coin_id)
), levels AS (
    SELECT coin_id, map(list(season), list(level)) AS levels
    FROM (
        SELECT coin_id, season, avg(price + slope * (last_t - t)) AS level FROM sloped GROUP BY ALL
    )
    GROUP BY coin_id
), fits AS (
    SELECT coin_id, slope, last_t, count(*) AS n, count(DISTINCT season) AS seasons,
        avg(price + slope * (last_t - t)) AS mean_level,
        1.2816 * sqrt(sum((dp - slope * dt) ** 2) / greatest(n - seasons - 1, 1)) AS half_band
    FROM sloped GROUP BY coin_id, slope, last_t
)
SELECT * FROM fits JOIN levels USING (coin_id)
