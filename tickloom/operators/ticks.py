"""Extract ticks and quotes from overlapping intraday responses, each covering the last 24 hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, struct

from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.operators.payloads import point_value_expr, with_aligned_points
from tickloom.operators.rows import prevent_inlining, get_max_row_per_key
from tickloom.schemas import MARKET_MEASURES, SAMPLE_KEY

# The 24 hours that a response covers, plus the one-hour polling interval.
MAX_TICK_AGE_MS = 25 * HOUR_MS


def deduplicate_ticks(
    ticks_df: DataFrame, max_age_ms: int = MAX_TICK_AGE_MS
) -> DataFrame:
    """Keep the earliest fetch of each tick, ignoring arrivals more than ``max_age_ms`` late."""
    first_fetch = F.min(struct("fetched_at", "fetch_id", *MARKET_MEASURES)).alias(
        "first"
    )
    on_time_df = ticks_df.filter(col("fetched_at") - col("timestamp") <= max_age_ms)
    return (
        on_time_df.groupBy(*SAMPLE_KEY)
        .agg(first_fetch)
        .select("*", "first.*")
        .drop("first")
    )


def get_latest_quotes(validated_df: DataFrame) -> DataFrame:
    """Return each coin's latest priced tick and its 24-hour change within the same response.

    Each response is reduced to one quote with array functions. The single aggregation that follows
    also supports streaming, with one state row per coin.
    """
    required_exprs = point_value_expr("p.prices"), "p.market_caps", "p.total_volumes"
    is_quote = " AND ".join(f"isnotnull({expr})" for expr in required_exprs)
    base_price_expr = (
        f"array_min(filter(quotes.prices, p -> p[0] >= newest.prices[0] - {DAY_MS}))[1]"
    )
    quotes_df = (
        with_aligned_points(validated_df)
        .selectExpr("*", prevent_inlining(f"filter(points, p -> {is_quote})", "quotes"))
        .filter("size(quotes) > 0")
        .withColumn("newest", array_max("quotes"))
        .withColumn("base", F.expr(base_price_expr))
        .selectExpr(
            "coin_id",
            "fetched_at",
            "fetch_id",
            "bigint(newest.prices[0]) AS timestamp",
            "newest.prices[1] AS price",
            f"{point_value_expr('newest.market_caps')} AS market_cap",
            f"{point_value_expr('newest.total_volumes')} AS volume",
            "try_divide(newest.prices[1] - base, base) AS change_24h",
        )
    )
    order_cols = ["timestamp", "fetched_at", "fetch_id", *MARKET_MEASURES, "change_24h"]
    return get_max_row_per_key(quotes_df, ["coin_id"], order_cols).drop(
        "fetched_at", "fetch_id"
    )
