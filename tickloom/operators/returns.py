"""Risk, correlation and distribution metrics for daily returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    desc,
    expr,
    lag,
    lit,
    percentile_approx,
    posexplode,
    regr_slope,
    size,
    trunc,
    when,
)

from tickloom.functions.coins import filter_coins
from tickloom.functions.measures import (
    correlation,
    relative_change,
    has_multiple_values,
)
from tickloom.operators.alerts import FLAT_DEVIATION, apply_rules, daily_rules
from tickloom.operators.bars import get_daily_prices, get_daily_samples
from tickloom.operators.indicators import coin_date_window, with_returns
from tickloom.operators.ordering import compute_exact_medians
from tickloom.operators.rows import broadcast_if_small
from tickloom.operators.runs import max_value_subquery
from tickloom.sources.scratch import materialize

MIN_SHARED_DAYS = 10
MAX_HEAT_MAP_COINS = 200
PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# A quantile's rank error is at most the number of returns divided by this value.
_QUANTILE_ACCURACY = 10_000


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute returns between consecutive daily rows as ``change``, dropping nulls."""
    returns = with_returns(prices).selectExpr(
        "coin_id", "date", "daily_return_pct AS change"
    )
    return returns.filter("change IS NOT NULL")


def get_forward_price(days: int) -> Column:
    """Return the coin's price exactly ``days`` calendar days after each row, or null if missing."""
    frame = f"RANGE BETWEEN {days:d} FOLLOWING AND {days:d} FOLLOWING"
    return expr(f"max(price) OVER (PARTITION BY coin_id ORDER BY date {frame})")


def compute_risk_profile(prices: DataFrame) -> DataFrame:
    """Compute each coin's volatility, best and worst daily returns, and maximum drawdown."""
    running_peak = F.max("price").over(
        coin_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_returns(prices)
        .withColumn("peak", running_peak)
        .groupBy("coin_id")
        .agg(
            expr("count(daily_return_pct) AS return_count"),
            expr("stddev_samp(daily_return_pct) AS volatility"),
            expr("max(daily_return_pct) AS best_return"),
            expr("min(daily_return_pct) AS worst_return"),
            expr("max(IF(peak > 0, (peak - price) / peak, NULL)) AS max_drawdown"),
        )
    )


def get_largest_coins(market: DataFrame, count: int) -> list[str]:
    """Return the top ``count`` coins by positive market cap on the table's latest date."""
    last_day = get_daily_samples(
        market.filter(col("date") == max_value_subquery(market, "date"))
    )
    largest = last_day.filter("market_cap > 0").orderBy(desc("market_cap"), "coin_id")
    return [row.coin_id for row in largest.select("coin_id").take(count)]


def compute_correlation_matrix(market: DataFrame, coins: Sequence[str]) -> DataFrame:
    """Compute the upper triangle of the daily return correlation matrix for the given coins.

    There is one cell per pair, so the coin count is capped at what a heat map can display. Use
    ``similar_coins`` for the whole market. Only rows for the given coins are read.
    """
    if len(coins) > MAX_HEAT_MAP_COINS:
        raise ValueError(
            f"a heat map takes at most {MAX_HEAT_MAP_COINS} coins, not {len(coins)}"
        )
    coin_pairs = (
        market.sparkSession.range(1)
        .select(lit(sorted(coins)).cast("array<string>").alias("coins"))
        .selectExpr("coins", "posexplode(coins) AS (position, coin_a)")
        .selectExpr(
            "coin_a", "explode(slice(coins, position + 2, size(coins))) AS coin_b"
        )
    )
    pair_stats = (
        compute_daily_returns(get_daily_prices(filter_coins(market, coins)))
        .groupBy("date")
        .agg(expr("sort_array(collect_list(struct(coin_id, change))) AS day"))
        .selectExpr("day", "posexplode(day) AS (position, a)")
        .selectExpr("a", "explode(slice(day, position + 2, size(day))) AS b")
        .selectExpr(
            "a.coin_id AS coin_a",
            "b.coin_id AS coin_b",
            "a.change AS x",
            "b.change AS y",
        )
        .groupBy("coin_a", "coin_b")
        .agg(expr("count(*) AS days"), correlation("x", "y").alias("correlation"))
    )
    return coin_pairs.join(pair_stats, ["coin_a", "coin_b"], "left").selectExpr(
        "coin_a",
        "coin_b",
        "coalesce(days, 0) AS shared_days",
        f"IF(days >= {MIN_SHARED_DAYS}, correlation, NULL) AS correlation",
    )


def compute_market_beta(prices: DataFrame, benchmark: str) -> DataFrame:
    """Compute each coin's beta and correlation against a benchmark coin, using one-day returns."""
    returns = (
        with_returns(prices)
        .withColumn("days", datediff("date", lag("date").over(coin_date_window())))
        .filter("days = 1 AND daily_return_pct IS NOT NULL")
        .selectExpr("coin_id", "date", "daily_return_pct AS own")
    )
    benchmark_returns = filter_coins(returns, [benchmark]).selectExpr(
        "date", "own AS lead"
    )
    return (
        returns.join(broadcast_if_small(benchmark_returns), "date")
        .groupBy("coin_id")
        .agg(
            expr("count(*) AS shared_days"),
            when(has_multiple_values("lead"), regr_slope("own", "lead")).alias("beta"),
            correlation("own", "lead").alias("correlation"),
        )
        .filter(col("shared_days") >= MIN_SHARED_DAYS)
    )


def estimate_monthly_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate monthly percentiles of daily returns across all coins, using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        compute_daily_returns(prices)
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            expr("count(*) AS return_count"),
            percentile_approx("change", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .selectExpr(
            "month_start",
            "percent",
            "return_count",
            "quantiles[position] AS return_value",
        )
    )


def alert_forward_returns(
    indicators: DataFrame, horizons: Sequence[int] = (1, 7, 14)
) -> DataFrame:
    """Summarize forward returns after alerts, per alert type and horizon in days."""
    price = col("price")
    return_cols = {
        f"after_{days}": relative_change(get_forward_price(days), price)
        for days in horizons
    }
    with_forward_returns = indicators.withColumns(return_cols).filter("price > 0")
    alerts = apply_rules(with_forward_returns, daily_rules(), list(return_cols)).select(
        "alert_type", *return_cols
    )
    stack_args = ", ".join(f"{days:d}, after_{days}" for days in horizons)
    alert_returns = (
        materialize(alerts, "alerts")
        .selectExpr(
            "alert_type",
            f"stack({len(return_cols)}, {stack_args}) AS (horizon_days, change)",
        )
        .filter("change IS NOT NULL")
    )
    group_cols = ["alert_type", "horizon_days"]
    return (
        alert_returns.groupBy(*group_cols)
        .agg(
            expr("count(*) AS alert_count"),
            expr("avg(change) AS mean_return"),
            expr("avg(int(change > 0)) AS share_up"),
        )
        .join(
            compute_exact_medians(alert_returns, group_cols, "change", "median_return"),
            group_cols,
        )
        .select(*group_cols, "alert_count", "mean_return", "median_return", "share_up")
    )


def build_return_vectors(market: DataFrame, num_days: int = 30) -> DataFrame:
    """Build a mean-centred, L2-normalized vector of each coin's last ``num_days`` daily returns.

    The dot product of two such vectors is the correlation of the returns. A coin must have a
    positive price on each of the table's last ``num_days + 1`` days, and non-constant returns.
    """
    recent = market.filter(
        col("date") >= date_sub(max_value_subquery(market, "date"), num_days)
    )
    return (
        compute_daily_returns(get_daily_prices(recent).filter("price > 0"))
        .groupBy("coin_id")
        .agg(
            expr("sort_array(collect_list(struct(date, change))).change AS changes"),
            expr("avg(change) AS mean"),
            expr("stddev_samp(change) AS deviation"),
        )
        .filter((size("changes") == num_days) & (col("deviation") > FLAT_DEVIATION))
        .selectExpr(
            "coin_id",
            f"transform(changes, x -> (x - mean) / (deviation * sqrt({num_days - 1}))) AS vector",
        )
    )
