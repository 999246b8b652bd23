"""Shared helpers for forecast eligibility, forecast dates and prediction intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, datediff, expr

from tickloom.operators.bars import get_latest_samples

HORIZON_DAYS = 14
MIN_PRICED_DAYS = 10

# Z-score for a two-sided 80% interval under a normal distribution.
BAND_Z_SCORE = 1.2816


def with_steps(models: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into one row per ``step`` from 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1, not {horizon}")
    return models.selectExpr("*", f"explode(sequence(1, {horizon:d})) AS step")


def with_forecast_dates(models: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into one row per ``forecast_date``, up to ``horizon`` days after ``last_date``."""
    return with_steps(models, horizon).selectExpr(
        "*", "date_add(last_date, step) AS forecast_date"
    )


def with_horizon_days(prices: DataFrame, horizon: int) -> DataFrame:
    """Add the days since the backtest cutoff, which is ``horizon`` days before each coin's last date."""
    cutoff = date_sub(F.max("date").over(Window.partitionBy("coin_id")), horizon)
    return prices.withColumn("horizon_days", datediff("date", cutoff))


def build_band_exprs(stddev_expr: str) -> list[str]:
    """Return SQL expressions for ``price_pred`` and the bounds of its 80% prediction interval."""
    return [
        "price_pred",
        f"price_pred - {BAND_Z_SCORE} * {stddev_expr} AS price_pred_lower",
        f"price_pred + {BAND_Z_SCORE} * {stddev_expr} AS price_pred_upper",
    ]


def forecast_eligibility(
    market: DataFrame,
    ohlc: DataFrame,
    horizon: int = HORIZON_DAYS,
    min_days: int = MIN_PRICED_DAYS,
) -> DataFrame:
    """Return the eligibility status and forecast date range of every coin in either raw table."""
    daily_df = get_latest_samples(market, ["price"]).unionByName(
        ohlc.select("coin_id"), allowMissingColumns=True
    )
    status_expr = f"""
        CASE WHEN dated_days = 0 THEN 'no_rows'
             WHEN priced_days < {min_days:d} THEN 'too_short'
             ELSE 'eligible'
        END
    """
    return (
        daily_df.withColumn("priced_date", expr("IF(price IS NULL, NULL, date)"))
        .groupBy("coin_id")
        .agg(
            expr("count(date) AS dated_days"),
            expr("count(priced_date) AS priced_days"),
            expr("max(priced_date) AS last_priced_date"),
        )
        .withColumn("status", expr(status_expr))
        .withColumn("origin", expr("IF(status = 'eligible', last_priced_date, NULL)"))
        .selectExpr(
            "coin_id",
            "status",
            "priced_days",
            "last_priced_date",
            "date_add(origin, 1) AS first_forecast_date",
            f"date_add(origin, {horizon:d}) AS last_forecast_date",
        )
    )
