"""Compare logged forecasts with actual prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, datediff, desc, expr, lead, rank

from tickloom.functions.epoch import epoch_hours, hour_start
from tickloom.functions.measures import nan_to_null
from tickloom.operators.bars import drop_null_prices
from tickloom.operators.rows import get_max_row_per_key
from tickloom.schemas import DAY_KEY, FORECAST_KEY

_BOUND_COLUMNS = ("price_pred_lower", "price_pred_upper")


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Drop duplicates left by retried writes and replace NaN with null."""
    return nan_to_null(forecast_log).dropDuplicates(list(FORECAST_KEY))


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the forecasts from each coin's latest run."""
    latest_run_window = Window.partitionBy("coin_id").orderBy(desc("forecast_run_ts"))
    ranked = deduplicate_forecasts(forecast_log).withColumn(
        "age", rank().over(latest_run_window)
    )
    return ranked.filter("age = 1").drop("age")


def forecast_overlay(prices: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Union each coin's actual prices and latest forecast into one series for charting."""
    actuals = drop_null_prices(prices).selectExpr(*DAY_KEY, "'actual' AS kind", "price")
    forecasts = get_latest_forecasts(forecast_log).selectExpr(
        "coin_id",
        "forecast_date AS date",
        "'forecast' AS kind",
        "price_pred AS price",
        "price_pred_lower AS price_lower",
        "price_pred_upper AS price_upper",
        "forecast_run_ts",
    )
    return actuals.unionByName(forecasts, allowMissingColumns=True)


def forecast_accuracy(forecast_log: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute MAE, MAPE and prediction band coverage per coin and forecast horizon."""
    first_day = F.min("forecast_date").over(
        Window.partitionBy("coin_id", "forecast_run_ts")
    )
    within_band_expr = "int(price >= price_pred_lower) * int(price <= price_pred_upper)"
    return (
        deduplicate_forecasts(forecast_log)
        .withColumn("horizon_days", datediff("forecast_date", first_day) + 1)
        .filter("price_pred IS NOT NULL")
        .withColumnRenamed("forecast_date", "date")
        .join(prices.filter("price > 0"), list(DAY_KEY))
        .groupBy("coin_id", "horizon_days")
        .agg(
            expr("count(*) AS scored_count"),
            expr("avg(abs(price_pred - price)) AS mae"),
            expr("avg(abs(price_pred - price) / price) AS mape"),
            expr(f"avg({within_band_expr}) AS coverage"),
        )
    )


def get_effective_bands(forecast_log: DataFrame) -> DataFrame:
    """Return the bands per coin and forecast date, valid from ``from_hour`` until ``until_hour``.

    A run takes effect at the first full hour at or after its timestamp. Only the latest run per
    effective hour is kept, so there is at most one band per hour regardless of forecast frequency.
    """
    day_key = ["coin_id", "forecast_date"]
    forecasts = forecast_log.withColumn(
        "from_hour", hour_start(ceil(epoch_hours("forecast_run_ts")))
    )
    bands = get_max_row_per_key(
        forecasts, [*day_key, "from_hour"], ["forecast_run_ts", *_BOUND_COLUMNS]
    )
    window = Window.partitionBy(*day_key).orderBy("from_hour")
    return bands.withColumn("until_hour", lead("from_hour").over(window))


def find_band_breaches(bars: DataFrame, bands: DataFrame) -> DataFrame:
    """Return bars priced outside the band in effect for their ``forecast_date`` and hour."""
    return (
        bars.join(
            bands.dropna(subset=list(_BOUND_COLUMNS)), ["coin_id", "forecast_date"]
        )
        .filter("hour_ts >= from_hour AND (until_hour IS NULL OR hour_ts < until_hour)")
        .filter("price < price_pred_lower OR price > price_pred_upper")
        .withColumn("side", expr("IF(price < price_pred_lower, 'below', 'above')"))
        .drop("from_hour", "until_hour")
    )
