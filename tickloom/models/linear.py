"""Forecasts whose least-squares fit has a closed form, so that plain aggregates compute it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lag,
    log,
    regr_slope,
    when,
)

from tickloom.functions.epoch import epoch_hours, hour_start
from tickloom.functions.measures import clamp
from tickloom.models.horizon import (
    HORIZON_DAYS,
    MIN_PRICED_DAYS,
    build_band_exprs,
    with_forecast_dates,
    with_steps,
)
from tickloom.operators.bars import drop_null_prices
from tickloom.operators.indicators import coin_date_window

_MAX_PERSISTENCE = 0.99
_FLAT_SPAN = 1e-9


def forecast_seasonal_linear(
    points: DataFrame, period: int, horizon: int, min_points: int
) -> DataFrame:
    """Fit ``price = slope * t + an intercept per t mod period`` per coin, and continue it.

    The slope comes from sums that are centred within each season. A season that was never seen is
    predicted from the overall means. Returns a row per coin and future ``t``, with its band.
    """
    seasons = points.groupBy("coin_id", expr(f"pmod(t, {period:d}) AS season")).agg(
        expr("count(*) AS n"),
        expr("max(t) AS last_t"),
        expr("struct(avg(t) AS t, avg(price) AS price) AS centre"),
        expr("regr_sxx(price, t) AS sxx"),
        expr("regr_sxy(price, t) AS sxy"),
        expr("regr_syy(price, t) AS syy"),
    )
    models = seasons.groupBy("coin_id").agg(
        expr("sum(n) AS points"),
        expr("count(*) AS seasons_seen"),
        expr("max(last_t) AS last_t"),
        expr("map_from_entries(collect_list(struct(season, centre))) AS centres"),
        expr(
            "struct(sum(n * centre.t) / sum(n) AS t, sum(n * centre.price) / sum(n) AS price)"
        ).alias("overall"),
        expr("try_divide(sum(sxy), sum(sxx)) AS slope"),
        expr(
            "greatest(sum(syy) - try_divide(sum(sxy), sum(sxx)) * sum(sxy), 0) AS unexplained"
        ),
    )
    deviation = "sqrt(try_divide(unexplained, points - seasons_seen - 1))"
    return (
        with_steps(models.filter(col("points") >= min_points), horizon)
        .withColumn("t", expr("last_t + step"))
        .withColumn("centre", expr(f"coalesce(centres[pmod(t, {period:d})], overall)"))
        .withColumn("price_pred", expr("centre.price + slope * (t - centre.t)"))
        .selectExpr("coin_id", "t", "seasons_seen", *build_band_exprs(deviation))
    )


def weekly_line_forecast(
    prices: DataFrame, horizon: int = HORIZON_DAYS, min_days: int = MIN_PRICED_DAYS
) -> DataFrame:
    """The next days of each coin from one straight trend plus weekday effects."""
    points = drop_null_prices(prices).selectExpr(
        "coin_id", "unix_date(date) AS t", "price"
    )
    forecast = forecast_seasonal_linear(points, 7, horizon, min_days).drop(
        "seasons_seen"
    )
    with_dates = forecast.withColumn("t", date_from_unix_date("t"))
    return with_dates.withColumnRenamed("t", "forecast_date")


def forecast_hourly_linear(
    bars: DataFrame, horizon: int = 24, min_bars: int = 48
) -> DataFrame:
    """The next hours of each coin seen at every hour of the day, from trend plus time of day."""
    points = drop_null_prices(bars).select(
        "coin_id", epoch_hours("hour_ts").cast("int").alias("t"), "price"
    )
    forecast = forecast_seasonal_linear(points, 24, horizon, min_bars).filter(
        "seasons_seen = 24"
    )
    timed = forecast.withColumn("t", hour_start(col("t"))).withColumnRenamed(
        "t", "hour_ts"
    )
    return timed.drop("seasons_seen")


def autoregressive_forecast(
    prices: DataFrame, horizon: int = HORIZON_DAYS, min_days: int = MIN_PRICED_DAYS
) -> DataFrame:
    """The next days of each coin from a first-order autoregression on its log price changes.

    Future changes approach a steady value geometrically, so their sum needs no recursion.
    """
    changes = (
        drop_null_prices(prices)
        .filter("price > 0")
        .withColumn("change", log("price") - lag(log("price")).over(coin_date_window()))
        .withColumn("earlier", lag("change").over(coin_date_window()))
        .filter("earlier IS NOT NULL")
    )
    span = F.max("earlier") - F.min("earlier")
    slope = when(span >= _FLAT_SPAN, regr_slope("change", "earlier"))
    models = (
        changes.groupBy("coin_id")
        .agg(
            expr("count(*) + 2 AS prices"),
            clamp(slope, _MAX_PERSISTENCE).alias("phi"),
            expr("avg(change) AS mean_change"),
            expr("avg(earlier) AS mean_earlier"),
            expr("max(date) AS last_date"),
            expr("max_by(price, date) AS last_price"),
            expr("max_by(change, date) AS last_change"),
        )
        .filter(col("prices") >= min_days)
        .withColumn("steady", expr("(mean_change - phi * mean_earlier) / (1 - phi)"))
    )
    total = "step * steady + (last_change - steady) * phi * (1 - pow(phi, step)) / (1 - phi)"
    return with_forecast_dates(models, horizon).selectExpr(
        "coin_id", "forecast_date", f"last_price * exp({total}) AS price_pred", "phi"
    )
