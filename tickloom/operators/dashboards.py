"""Datasets for the dashboard's charts and tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, row_number

from tickloom.functions.coins import Coins, filter_coins
from tickloom.functions.measures import nan_to_null
from tickloom.operators.indicators import (
    compute_indicators_since,
    with_price_indicators,
    with_returns,
)
from tickloom.operators.ordering import rank_descending
from tickloom.operators.runs import max_value_subquery
from tickloom.schemas import CANDLE_MEASURES, DAY_KEY
from tickloom.sources.scratch import materialize

CHART_COLUMNS = (
    "price",
    "avg_price_7d",
    "avg_price_30d",
    "rsi_strength_14d",
    *CANDLE_MEASURES,
)
_SCREENER_COLUMNS = (
    "price",
    "market_cap",
    "rsi_strength_14d",
    "intraday_range_pct",
    "price_return_7d_pct",
)


def chart_series(
    market: DataFrame, ohlc: DataFrame, start: date, end: date, coins: Coins = None
) -> DataFrame:
    """Return prices, averages, RSI and candles for ``coins`` from ``start`` to ``end`` inclusive.

    The coin and end-date filters are pushed down to the scan. The start-date filter is applied
    last, because the first days of the range need earlier rows for their lookback windows.
    """
    market, ohlc = (
        filter_coins(df, coins).filter(col("date") <= end) for df in (market, ohlc)
    )
    return compute_indicators_since(market, ohlc, start).select(
        *DAY_KEY, *CHART_COLUMNS
    )


def preview(df: DataFrame, key: Sequence[str], limit: int = 50) -> DataFrame:
    """Return the first ``limit`` rows ordered by ``key``, independent of the file layout."""
    return nan_to_null(df).orderBy(*key).limit(limit)


def build_coin_screener(latest_indicators: DataFrame) -> DataFrame:
    """Return each coin's latest indicators, their age and its market cap rank among up-to-date coins."""
    latest = materialize(
        latest_indicators.select(*DAY_KEY, *_SCREENER_COLUMNS), "newest"
    )
    days_behind = datediff(max_value_subquery(latest, "date"), "date").cast("bigint")
    screener = latest.withColumn("days_behind", days_behind)
    # Exclude unranked coins from the join, where all unknown market caps would skew onto one key.
    is_rankable = expr("days_behind = 0 AND coalesce(market_cap, 0) > 0")
    ranks = rank_descending(
        screener.filter(is_rankable), ["date"], "market_cap", "cap_rank"
    )
    ranked = screener.filter(is_rankable).join(ranks, ["date", "market_cap"])
    return screener.filter(~is_rankable).unionByName(ranked, allowMissingColumns=True)


def build_market_overview(samples: DataFrame) -> DataFrame:
    """Summarize daily samples by date: totals, rising and falling counts, and the market cap leader."""
    leader_expr = "min(IF(market_cap > 0, struct(-market_cap AS less, coin_id), NULL))"
    return (
        with_returns(samples)
        .groupBy("date")
        .agg(
            expr("count(*) AS coin_count"),
            expr("coalesce(sum(market_cap), 0) AS total_market_cap"),
            expr("coalesce(sum(volume), 0) AS total_volume"),
            expr("count_if(price > previous_price) AS rising"),
            expr("count_if(price < previous_price) AS falling"),
            expr(f"{leader_expr}.coin_id AS leader"),
            expr(f"try_divide(-{leader_expr}.less, sum(market_cap)) AS leader_share"),
        )
    )


def get_top_movers(prices: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by seven-row return.

    Spark limits each task's output to ``places`` rows per day and side before the shuffle.
    """
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs("price_return_7d_pct").desc(), "coin_id"
    )
    return (
        with_price_indicators(prices)
        .filter("price_return_7d_pct != 0")
        .withColumn("side", expr("IF(price_return_7d_pct > 0, 'gainer', 'loser')"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("date", "side", "place", "coin_id", "price", "price_return_7d_pct")
    )
