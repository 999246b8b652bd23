"""Aggregate samples, ticks and candles to one row per coin and hour, day, week or month.

These aggregations come first in nearly every query plan. They partially aggregate before the
shuffle and partition each coin by hour or day, so downstream per-coin operations see at most one
row per period, however densely the coin is sampled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from tickloom import schemas
from tickloom.functions.epoch import HOUR_MS, utc_date, utc_hour
from tickloom.functions.measures import candle_range, exceeds, nan_to_null
from tickloom.operators.rows import get_max_row_per_key, union_labelled
from tickloom.schemas import DAY_KEY, HOUR_KEY, MARKET_MEASURES

# Among duplicates of an hourly bar, prefer the most complete: latest tick, then highest volume.
BAR_DEDUP_ORDER = ("timestamp", "volume", "price", "market_cap")


def drop_null_dates(df: DataFrame) -> DataFrame:
    """Drop rows with a null date."""
    return df.filter("date IS NOT NULL")


def get_latest_samples(
    market: DataFrame, measures: Sequence[str] = MARKET_MEASURES
) -> DataFrame:
    """Return the latest sample per coin and date, nulls included. Null dates form their own group."""
    return get_max_row_per_key(market, DAY_KEY, ["timestamp", *measures])


def get_daily_samples(market: DataFrame) -> DataFrame:
    """Return the latest sample per coin and non-null date."""
    return get_latest_samples(drop_null_dates(market))


def get_daily_prices(market: DataFrame) -> DataFrame:
    """Return the price of the latest sample per coin and day, even if that price is null."""
    return get_latest_samples(drop_null_dates(market), ["price"]).drop("timestamp")


def drop_null_prices(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN price. Zero is a valid price."""
    return df.filter("price IS NOT NULL AND NOT isnan(price)")


def daily_candles(ohlc: DataFrame) -> DataFrame:
    """Return one candle per coin and day: first open, highest high, lowest low and last close."""
    return merge_candles(to_partial_candles(ohlc)).drop("opened_at", "closed_at")


def to_partial_candles(ohlc: DataFrame) -> DataFrame:
    """Convert raw candles with a non-null date to the input and output schema of ``merge_candles``."""
    time_exprs = ("timestamp AS opened_at", "timestamp AS closed_at")
    return nan_to_null(drop_null_dates(ohlc)).selectExpr(
        *DAY_KEY, *schemas.CANDLE_MEASURES, *time_exprs
    )


def merge_candles(partial_candles: DataFrame) -> DataFrame:
    """Merge partial candles into one per coin and day. The result can be merged again incrementally.

    Ties on the open or close timestamp are broken by the highest open or close.
    """
    first_open = "max(struct(-opened_at AS earliness, open))"
    last_close = "max(struct(closed_at, close))"
    return partial_candles.groupBy(*DAY_KEY).agg(
        expr(f"{first_open}.open AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr(f"{last_close}.close AS close"),
        expr(f"-{first_open}.earliness AS opened_at"),
        expr(f"{last_close}.closed_at AS closed_at"),
    )


def candle_rollups(ohlc: DataFrame) -> DataFrame:
    """Roll up each coin's candles by day, week (starting Monday) and month, and add their range."""
    periods_expr = """
        stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'))
        AS (period, period_start)
    """
    key = ["coin_id", "period", "period_start"]
    return (
        nan_to_null(drop_null_dates(ohlc))
        .selectExpr("*", periods_expr)
        .groupBy(*key, "timestamp")
        .agg(
            expr("max(open) AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("max(close) AS close"),
        )
        .groupBy(*key)
        .agg(
            expr("min_by(open, timestamp) AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("max_by(close, timestamp) AS close"),
            expr("count(*) AS candle_count"),
        )
        .select(
            *key,
            *schemas.CANDLE_MEASURES,
            candle_range().alias("range_pct"),
            "candle_count",
        )
    )


def hourly_bars(ticks: DataFrame, per: Sequence[str] = ("coin_id",)) -> DataFrame:
    """Aggregate ticks by UTC hour: last non-null price and market cap, total volume, last timestamp.

    Ticks must be deduplicated within ``per``, or their volume is double-counted.
    """
    hour = expr(f"floor(timestamp / {HOUR_MS}) AS hour")
    bars = (
        nan_to_null(ticks)
        .groupBy(*per, hour)
        .agg(
            expr("max(timestamp) AS timestamp"),
            expr("max_by(price, IF(price IS NULL, NULL, timestamp)) AS price"),
            expr(
                "max_by(market_cap, IF(market_cap IS NULL, NULL, timestamp)) AS market_cap"
            ),
            expr("coalesce(sum(volume), 0) AS volume"),
            expr("count(*) AS tick_count"),
        )
    )
    time_cols = {"hour_ts": utc_hour("timestamp"), "date": utc_date("timestamp")}
    return bars.withColumns(time_cols).drop("hour")


def deduplicate_bars(hourly_log: DataFrame) -> DataFrame:
    """Return one bar per coin and hour from a log in which every poll repeats the last day's bars."""
    deduplicated = get_max_row_per_key(hourly_log, HOUR_KEY, [*BAR_DEDUP_ORDER, "date"])
    return deduplicated.select(*schemas.column_names(schemas.MARKET_HOURLY))


def deduplicate_bars_with_tolerance(hourly_log: DataFrame) -> DataFrame:
    """Like ``deduplicate_bars``, but treat volumes within floating-point tolerance as equal."""
    most_complete = get_max_row_per_key(hourly_log, HOUR_KEY, ["timestamp", "volume"])
    has_max_volume = coalesce(~exceeds(col("most"), col("volume")), isnull("most"))
    candidates = nan_to_null(hourly_log).join(
        most_complete.withColumnRenamed("volume", "most"), [*HOUR_KEY, "timestamp"]
    )
    order_cols = ["timestamp", "price", "market_cap", "volume", "date"]
    deduplicated = get_max_row_per_key(
        candidates.filter(has_max_volume), HOUR_KEY, order_cols
    )
    return deduplicated.select(*schemas.column_names(schemas.MARKET_HOURLY))


def candles_from_hourly(hourly_log: DataFrame, ohlc: DataFrame) -> DataFrame:
    """Build daily candles from hourly prices, flagging the days that the OHLC feed also covers."""
    candles = (
        drop_null_prices(deduplicate_bars(hourly_log))
        .groupBy(*DAY_KEY)
        .agg(
            expr("min_by(price, hour_ts) AS open"),
            expr("max(price) AS high"),
            expr("min(price) AS low"),
            expr("max_by(price, hour_ts) AS close"),
            expr("count(*) AS bar_count"),
        )
    )
    feed_days = ohlc.select(*DAY_KEY).distinct().withColumn("in_feed", lit(True))
    return candles.join(feed_days, list(DAY_KEY), "left").select(
        *DAY_KEY,
        *schemas.CANDLE_MEASURES,
        candle_range().alias("intraday_range_pct"),
        "bar_count",
        expr("in_feed IS NOT NULL AS has_feed_candle"),
    )


def price_timeline(market: DataFrame, hourly_log: DataFrame) -> DataFrame:
    """Build each coin's price series from hourly bars, using the day's last sample if it has none."""
    columns = ["coin_id", "timestamp", "date", "price", "market_cap"]
    hourly = deduplicate_bars(hourly_log).select(*columns)
    daily = get_daily_samples(market).join(
        hourly.select(*DAY_KEY).distinct(), list(DAY_KEY), "anti"
    )
    timeline = union_labelled("feed", hourly=hourly, daily=daily.select(*columns))
    return timeline.select(
        "coin_id", "timestamp", "date", "feed", "price", "market_cap"
    )
