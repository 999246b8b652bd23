"""Alert rules over indicator rows. Missing values never trigger alerts, and comparisons are strict."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    row_number,
    stddev_samp,
    when,
)

from tickloom.functions.measures import candle_range, exceeds, nan_to_null
from tickloom.operators.bars import daily_candles, drop_null_dates
from tickloom.operators.indicators import (
    coin_date_window,
    with_price_indicators,
    with_returns,
)
from tickloom.operators.rows import prevent_inlining

# Severity level for each alert type.
ALERT_LEVELS = {
    "RSI_OVERBOUGHT": "warning",
    "RSI_OVERSOLD": "info",
    "BULLISH_TREND": "info",
    "BEARISH_TREND": "warning",
    "HIGH_VOLATILITY": "warning",
}

# A standard deviation of returns below this indicates a stale or pegged price.
FLAT_DEVIATION = 1e-9


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds for overbought and oversold RSI and for the intraday range."""

    overbought: float = 70.0
    oversold: float = 30.0
    volatility: float = 0.05


DEFAULT_THRESHOLDS = Thresholds()


def _build_alert_struct(alert_type: str, value_expr: str) -> Column:
    return expr(
        f"struct('{alert_type}' AS alert_type, {value_expr} AS alert_value, "
        f"'{ALERT_LEVELS[alert_type]}' AS alert_level)"
    )


def rsi_rule(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Build the overbought/oversold rule, with the RSI as the alert value."""
    rsi_col = "rsi_strength_14d"
    return when(
        exceeds(col(rsi_col), lit(thresholds.overbought)),
        _build_alert_struct("RSI_OVERBOUGHT", rsi_col),
    ).when(
        exceeds(lit(thresholds.oversold), col(rsi_col)),
        _build_alert_struct("RSI_OVERSOLD", rsi_col),
    )


def _choose_by_trend(bullish: Column, bearish: Column) -> Column:
    short_avg = col("avg_price_7d")
    long_avg = col("avg_price_30d")
    return when(exceeds(short_avg, long_avg), bullish).when(
        exceeds(long_avg, short_avg), bearish
    )


def trend_rule() -> Column:
    """Build the bullish/bearish rule, which fires on every row whose moving averages differ.

    The alert value is the absolute difference between the averages.
    """
    spread_expr = "abs(avg_price_7d - avg_price_30d)"
    return _choose_by_trend(
        _build_alert_struct("BULLISH_TREND", spread_expr),
        _build_alert_struct("BEARISH_TREND", spread_expr),
    )


def volatility_rule(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Build the high-volatility rule, with the intraday range as the alert value."""
    is_volatile = exceeds(col("intraday_range_pct"), lit(thresholds.volatility))
    return when(
        is_volatile, _build_alert_struct("HIGH_VOLATILITY", "intraday_range_pct")
    )


def daily_rules(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """Return the rules that apply to the daily fact table."""
    return [rsi_rule(thresholds), trend_rule(), volatility_rule(thresholds)]


def apply_rules(
    df: DataFrame, rules: Sequence[Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per triggered alert, with ``keep_cols`` from its source row. Needs no shuffle."""
    alerts = nan_to_null(df).select(*keep_cols, explode(array(*rules)).alias("alert"))
    return alerts.filter("alert IS NOT NULL").select(*keep_cols, "alert.*")


def generate_daily_alerts(
    indicators: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Generate up to three alerts per row of the fact table."""
    alerts = apply_rules(
        drop_null_dates(indicators), daily_rules(thresholds), ["coin_id", "date"]
    )
    return alerts.withColumnRenamed("date", "alert_date")


def detect_trend_crossovers(prices: DataFrame) -> DataFrame:
    """Return the days on which the short moving average crosses the long one."""
    return (
        with_price_indicators(prices)
        .withColumn("direction", _choose_by_trend(lit("bullish"), lit("bearish")))
        .filter("direction IS NOT NULL")
        .withColumn("earlier", lag("direction").over(coin_date_window()))
        .filter("direction != earlier")
        .select("coin_id", "date", "direction", "avg_price_7d", "avg_price_30d")
    )


def dynamic_volatility_alerts(
    ohlc: DataFrame, lookback: int = 90, min_days: int = 30, percentile: int = 95
) -> DataFrame:
    """Return the days whose range exceeds a rolling percentile of the coin's preceding ranges."""
    prior_ranges = collect_list("alert_value").over(
        coin_date_window().rowsBetween(-lookback, -1)
    )
    rank_expr = f"int(({percentile:d} * size(earlier) + 99) DIV 100)"
    return (
        daily_candles(ohlc)
        .select("coin_id", "date", candle_range().alias("alert_value"))
        .filter("alert_value IS NOT NULL")
        .withColumn("earlier", prior_ranges)
        .filter(f"size(earlier) >= {min_days:d}")
        .selectExpr(
            "*",
            prevent_inlining(
                f"element_at(sort_array(earlier), {rank_expr})", "threshold"
            ),
        )
        .filter(exceeds(col("alert_value"), col("threshold")))
        .selectExpr("coin_id", "date AS alert_date", "alert_value", "threshold")
    )


def price_anomalies(
    prices: DataFrame, lookback: int = 30, z_threshold: float = 4.0
) -> DataFrame:
    """Find daily returns whose absolute z-score against preceding returns exceeds ``z_threshold``."""
    lookback_window = coin_date_window().rowsBetween(-lookback, -1)
    return (
        with_returns(prices)
        .filter("daily_return_pct IS NOT NULL")
        .select(
            "*",
            row_number().over(coin_date_window()).alias("position"),
            avg("daily_return_pct").over(lookback_window).alias("usual"),
            stddev_samp("daily_return_pct").over(lookback_window).alias("deviation"),
        )
        .filter((col("position") > lookback) & (col("deviation") > FLAT_DEVIATION))
        .withColumn("z_score", expr("try_divide(daily_return_pct - usual, deviation)"))
        .filter(F.abs("z_score") > z_threshold)
        .select("coin_id", "date", "price", "daily_return_pct", "z_score")
    )
