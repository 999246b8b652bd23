"""Join user-entered watchlists to market data. Popular coins cause skew, so joins are salted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    lit,
)

from tickloom.functions.coins import split_coin_list
from tickloom.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    generate_daily_alerts,
)
from tickloom.operators.bars import drop_null_dates
from tickloom.operators.rows import salted_join, union_labelled
from tickloom.schemas import DAY_KEY

# Watchlists with this setting select the coins for candles, forecasts and alerts.
ALERT_SETTING = "coin_ids_ohlc"


def filter_alert_watchlists(watchlists_df: DataFrame) -> DataFrame:
    """Return the watchlists that subscribe to alerts."""
    return watchlists_df.filter(col("setting") == ALERT_SETTING)


def explode_watchlists(watchlists_df: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct coin, with its occurrence count in ``mentions``."""
    return (
        watchlists_df.withColumn("coin_id", explode(split_coin_list("coin_csv")))
        .groupBy("list_id", "coin_id", "setting")
        .agg(expr("count(*) AS mentions"))
    )


def compute_watchlist_coverage(
    watchlists_df: DataFrame, market_df: DataFrame, ohlc_df: DataFrame
) -> DataFrame:
    """Count the days with market samples and the days with candles for each watchlist entry."""
    days_df = union_labelled(
        "feed", market=market_df.select(*DAY_KEY), candle=ohlc_df.select(*DAY_KEY)
    )
    counts_df = (
        drop_null_dates(days_df)
        .distinct()
        .groupBy("coin_id")
        .agg(
            *(
                expr(f"count_if(feed = '{feed}') AS {feed}")
                for feed in ("market", "candle")
            )
        )
    )
    entries_df = explode_watchlists(watchlists_df)
    return salted_join(entries_df, counts_df, "coin_id", "list_id", "left").selectExpr(
        *entries_df.columns,
        "coalesce(market, 0) AS market_days",
        "coalesce(candle, 0) AS candle_days",
    )


def generate_watchlist_alerts(
    watchlists_df: DataFrame,
    latest_indicators_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Generate alerts for each watchlist from the latest indicators of its coins."""
    entries_df = explode_watchlists(watchlists_df).select("list_id", "coin_id")
    return salted_join(
        entries_df,
        generate_daily_alerts(latest_indicators_df, thresholds),
        "coin_id",
        "list_id",
    )


def unserved_lists(
    watchlists_df: DataFrame, latest_indicators_df: DataFrame
) -> DataFrame:
    """Return watchlists with no indicator row for any of their coins, including empty lists."""
    matched_df = salted_join(
        explode_watchlists(watchlists_df),
        latest_indicators_df.select("coin_id"),
        "coin_id",
        "list_id",
        "semi",
    )
    coin_count = coalesce(
        array_size(array_distinct(split_coin_list("coin_csv"))), lit(0)
    )
    return watchlists_df.join(
        matched_df.select("list_id").distinct(), "list_id", "anti"
    ).select("list_id", coin_count.cast("bigint").alias("listed_coins"))
