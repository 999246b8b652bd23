"""Backtest the per-coin forecast models against each other and a naive baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.models.horizon import (
    HORIZON_DAYS,
    MIN_PRICED_DAYS,
    with_forecast_dates,
    with_horizon_days,
)
from tickloom.models.linear import autoregressive_forecast, weekly_line_forecast
from tickloom.models.trend import trend_forecast
from tickloom.operators.bars import drop_null_prices
from tickloom.operators.rows import union_labelled
from tickloom.schemas import DAY_KEY
from tickloom.sources.scratch import materialize


def last_price_forecast(prices: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return a naive baseline forecast that carries each coin's last price forward."""
    latest_df = (
        drop_null_prices(prices)
        .groupBy("coin_id")
        .agg(
            expr("count(*) AS days"),
            expr("max(date) AS last_date"),
            expr("max_by(price, date) AS price_pred"),
        )
        .filter(col("days") >= MIN_PRICED_DAYS)
    )
    return with_forecast_dates(latest_df, horizon).select(
        "coin_id", "forecast_date", "price_pred"
    )


MODELS = {
    "trend": trend_forecast,
    "weekly_line": weekly_line_forecast,
    "autoregressive": autoregressive_forecast,
    "last_price": last_price_forecast,
}


def build_leaderboard(prices: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Compute relative errors by model and horizon, holding out each coin's last ``horizon`` days.

    Input is filtered to positive prices so that all models are scored on the same coins and days.
    Errors are reported as percentiles because a single outlier, such as a misplaced decimal point,
    would dominate the mean.
    """
    split_df = materialize(
        with_horizon_days(drop_null_prices(prices).filter("price > 0"), horizon),
        "split",
    )
    train_df = split_df.filter("horizon_days <= 0").drop("horizon_days")
    predictions = {
        name: model(train_df, horizon).selectExpr(
            "coin_id", "forecast_date AS date", "price_pred"
        )
        for name, model in MODELS.items()
    }
    return (
        union_labelled("model", **predictions)
        .join(split_df.filter("horizon_days > 0"), list(DAY_KEY))
        .withColumn("error", expr("abs(price_pred / price - 1)"))
        .groupBy("model", "horizon_days")
        .agg(
            expr("count(*) AS scored_count"),
            expr("percentile_approx(error, 0.5) AS median_error"),
            expr("percentile_approx(error, 0.9) AS p90_error"),
        )
    )
