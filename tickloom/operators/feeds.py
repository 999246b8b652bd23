"""Data quality metrics for feed completeness, freshness and consistency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_agg,
    lag,
    last,
    row_number,
    struct,
    xxhash64,
)

from tickloom.functions.epoch import DAY_MS, HOUR_MS, utc_hour
from tickloom.functions.measures import nan_to_null
from tickloom.operators.bars import drop_null_prices
from tickloom.operators.indicators import coin_date_window
from tickloom.operators.rows import union_labelled
from tickloom.schemas import MARKET_MEASURES, SAMPLE_KEY

HTTP_RATE_LIMITED = 429
CALL_OUTCOMES = ("usable", "rate_limited", "failed", "bad_body")
SESSION_GAP_MS = 2 * HOUR_MS

# Interval between scheduled loads of each raw table.
SCHEDULE_MS = {"market_daily": DAY_MS, "ohlc": DAY_MS, "market_hourly": HOUR_MS}

# HyperLogLog sketches with 2**15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15


def find_series_gaps(prices: DataFrame) -> DataFrame:
    """Find the date ranges with no price between two priced days of a coin."""
    numbered = prices.withColumn("position", row_number().over(coin_date_window()))
    return (
        drop_null_prices(numbered)
        .select(
            "*",
            lag("date").over(coin_date_window()).alias("last_date"),
            lag("position").over(coin_date_window()).alias("last_position"),
        )
        .selectExpr(
            "coin_id",
            "date_add(last_date, 1) AS gap_start",
            "date_sub(date, 1) AS gap_end",
            "bigint(datediff(date, last_date) - 1) AS missing_days",
            "bigint(position - last_position - 1) AS null_price_days",
        )
        .filter("missing_days > 0")
    )


def feed_freshness(**tables: DataFrame) -> DataFrame:
    """Compute how far each coin's latest row lags behind the latest row of each raw table."""
    keys = {name: df.select(*SAMPLE_KEY) for name, df in tables.items()}
    latest_exprs = [
        expr(f"max(IF(source = '{name}', timestamp, NULL)) AS {name}") for name in keys
    ]
    latest_per_coin = (
        union_labelled("source", **keys).groupBy("coin_id").agg(*latest_exprs)
    )
    high_watermarks = latest_per_coin.select(
        struct(*(F.max(name).alias(name) for name in keys))
    ).scalar()
    stack_args = ", ".join(
        f"'{name}', {name}, fronts.{name}, {SCHEDULE_MS[name]}" for name in keys
    )
    return (
        latest_per_coin.withColumn("fronts", high_watermarks)
        .selectExpr(
            "coin_id",
            f"stack({len(keys)}, {stack_args}) AS (table_name, newest, front, schedule)",
        )
        .selectExpr(
            "coin_id",
            "table_name",
            "newest AS newest_timestamp",
            "front - newest AS lag_ms",
            "(front - newest) DIV schedule AS missed_runs",
        )
    )


def reconcile_closes(
    ohlc: DataFrame, market: DataFrame, tolerance_ms: int = DAY_MS
) -> DataFrame:
    """Compare each candle's close with the latest price sample at most ``tolerance_ms`` before it.

    This as-of join uses a union and a window instead of pairing rows. Both feeds are split into
    time buckets as wide as the tolerance, and the last sample is forward-filled within each. A
    sample is also copied to the next bucket, the only other one where it can match. Rows are first
    aggregated by millisecond, so the bucket width bounds the partition size even for a hot key.
    """
    candles = nan_to_null(ohlc).selectExpr(*SAMPLE_KEY, "close", "true AS is_candle")
    samples = drop_null_prices(market).selectExpr(
        *SAMPLE_KEY, "price", "false AS is_candle"
    )
    timeline = (
        candles.unionByName(samples, allowMissingColumns=True)
        .groupBy(*SAMPLE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("close", "price", "is_candle")))
        .selectExpr("*", "explode(IF(price IS NULL, array(0), array(0, 1))) AS ahead")
        .withColumn("stretch", expr(f"floor(timestamp / {tolerance_ms:d}) + ahead"))
    )
    bucket_window = Window.partitionBy("coin_id", "stretch").orderBy("timestamp")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        timeline.select(
            "*",
            expr("max(IF(price IS NULL, NULL, timestamp))")
            .over(running_window)
            .alias("sampled_at"),
            last("price", ignorenulls=True).over(running_window).alias("sampled"),
        )
        .filter("is_candle AND ahead = 0")
        .withColumn("recent", expr(f"timestamp - sampled_at <= {tolerance_ms:d}"))
        .selectExpr(
            *SAMPLE_KEY,
            "close",
            "IF(recent, sampled_at, NULL) AS sample_timestamp",
            "IF(recent, sampled, NULL) AS price",
            "IF(recent, try_divide(close - sampled, sampled), NULL) AS deviation",
        )
    )


def summarize_arrival_delays(raw_ticks: DataFrame) -> DataFrame:
    """Count ticks, received copies and corrected ticks by first-arrival delay in whole hours."""
    has_conflict = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        for name in MARKET_MEASURES
    )
    return (
        raw_ticks.groupBy(*SAMPLE_KEY)
        .agg(
            expr(f"floor((min(fetched_at) - timestamp) / {HOUR_MS}) AS delay_hours"),
            expr("count(*) AS copies"),
            expr(f"{has_conflict} AS corrected"),
        )
        .groupBy("delay_hours")
        .agg(
            expr("count(*) AS tick_count"),
            expr("sum(copies) AS copy_count"),
            expr("count_if(corrected) AS corrected_ticks"),
        )
    )


def estimate_log_redundancy(hourly_log: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct coin and bar counts per day and month.

    Only sketches are shuffled, and the monthly sketches are merged from the daily ones.
    """
    return (
        hourly_log.groupBy("date")
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg(xxhash64("coin_id"), _SKETCH_BITS).alias("coins"),
            hll_sketch_agg(xxhash64("coin_id", "hour_ts"), _SKETCH_BITS).alias("bars"),
        )
        .selectExpr(
            "*",
            "stack(2, 'day', date, 'month', trunc(date, 'month')) AS (period, period_start)",
        )
        .groupBy("period", "period_start")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(coins)) AS coin_count"),
            expr("hll_sketch_estimate(hll_union_agg(bars)) AS bar_count"),
        )
    )


def call_outcomes(validated_calls: DataFrame) -> DataFrame:
    """Classify each API call as one of ``CALL_OUTCOMES`` by its validation result and HTTP status."""
    outcome_expr = f"""
        CASE WHEN fault IS NULL THEN 'usable'
             WHEN http_status = {HTTP_RATE_LIMITED} THEN 'rate_limited'
             WHEN fault = 'failed_call' THEN 'failed'
             ELSE 'bad_body'
        END AS outcome
    """
    return validated_calls.selectExpr("fetch_id", "coin_id", "fetched_at", outcome_expr)


def summarize_hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count distinct calls by outcome, and coins with no usable response, per UTC hour."""
    return (
        outcomes.groupBy("coin_id", utc_hour("fetched_at").alias("hour_ts"))
        .agg(
            expr("count(*) AS calls"),
            *(
                expr(f"count_if(outcome = '{name}') AS {name}")
                for name in CALL_OUTCOMES
            ),
        )
        .groupBy("hour_ts")
        .agg(
            expr("sum(calls) AS call_count"),
            *(expr(f"sum({name}) AS {name}_count") for name in CALL_OUTCOMES),
            expr("count_if(usable = 0) AS coins_missed"),
        )
    )


def aggregate_call_spans(polls: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pre-aggregate each coin's distinct calls into time buckets too short to contain a session gap."""
    return (
        polls.groupBy("coin_id", expr(f"floor(fetched_at / {gap_ms:d}) AS stretch"))
        .agg(
            expr("min(fetched_at) AS first_fetched_at"),
            expr("max(fetched_at) AS last_fetched_at"),
            expr("count(*) AS call_count"),
        )
        .drop("stretch")
    )


def sessionize_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge each coin's call spans into sessions wherever they are less than ``gap_ms`` apart."""
    window = Window.partitionBy("coin_id").orderBy("first_fetched_at")
    previous_end = F.max("last_fetched_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("breaks", col("first_fetched_at") - previous_end >= gap_ms)
        .withColumn("session", count_if("breaks").over(window))
        .groupBy("coin_id", "session")
        .agg(
            expr("min(first_fetched_at) AS first_fetched_at"),
            expr("max(last_fetched_at) AS last_fetched_at"),
            expr("sum(call_count) AS call_count"),
        )
        .drop("session")
    )
