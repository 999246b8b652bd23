"""The daily fact table: moving averages, RSI, range and momentum per coin.

Windows are measured in rows, not days. They end at the current row and are partial at the start
of a series. Missing dates are not filled. All windows share one shuffle and one sort.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, expr, lag, lead, row_number

from tickloom import schemas
from tickloom.functions.coins import Coins, filter_coins
from tickloom.functions.measures import candle_range
from tickloom.operators.bars import daily_candles, drop_null_dates, get_latest_samples
from tickloom.schemas import DAY_KEY


@dataclass(frozen=True)
class Lookbacks:
    """Window lengths in rows. Overriding the defaults does not change the output column names."""

    short: int = 7
    long: int = 30
    rsi: int = 14
    momentum: int = 7

    @property
    def reach(self) -> int:
        """Maximum number of preceding rows that a row's indicators depend on."""
        return max(self.short - 1, self.long - 1, self.rsi, self.momentum)


DEFAULT_LOOKBACKS = Lookbacks()


def coin_date_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by date."""
    return Window.partitionBy("coin_id").orderBy("date")


def join_daily_inputs(
    market: DataFrame, ohlc: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each coin's last sample of the day to that day's candle.

    ``how="left"`` keeps days without a candle, and ``"inner"`` drops them. Both sides are already
    partitioned and sorted by coin and date, so a sort-merge join is cheaper than a broadcast join.
    """
    candles = daily_candles(ohlc).hint("merge")
    return (
        get_latest_samples(market).drop("timestamp").join(candles, list(DAY_KEY), how)
    )


def with_returns(series: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add the previous row's price, along with the return, gain and loss relative to it."""
    return series.withColumn(
        "previous_price", lag("price").over(window or coin_date_window())
    ).selectExpr(
        "*",
        "try_divide(price - previous_price, previous_price) AS daily_return_pct",
        "greatest(price - previous_price, 0) AS gain",
        "greatest(previous_price - price, 0) AS loss",
    )


def with_price_indicators(
    series: DataFrame,
    window: WindowSpec | None = None,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
) -> DataFrame:
    """Add both moving averages, RSI, momentum and return to a series with a ``price`` column.

    RSI uses simple averages of gains and losses, and is null when the window has no losses.
    """
    window = window or coin_date_window()
    moving_avg_specs = {
        "avg_price_7d": ("price", lookbacks.short),
        "avg_price_30d": ("price", lookbacks.long),
        "mean_gain": ("gain", lookbacks.rsi),
        "mean_loss": ("loss", lookbacks.rsi),
    }
    windowed = with_returns(series, window).select(
        "*",
        lag("price", lookbacks.momentum).over(window).alias("earlier_price"),
        *(
            avg(source_col).over(window.rowsBetween(1 - length, 0)).alias(name)
            for name, (source_col, length) in moving_avg_specs.items()
        ),
    )
    return windowed.selectExpr(
        *series.columns,
        "avg_price_7d",
        "avg_price_30d",
        "100 - 100 / (1 + try_divide(mean_gain, mean_loss)) AS rsi_strength_14d",
        "price - earlier_price AS price_momentum_7d",
        "try_divide(price, earlier_price) - 1 AS price_return_7d_pct",
    )


def fact_rows(inputs: DataFrame, lookbacks: Lookbacks = DEFAULT_LOOKBACKS) -> DataFrame:
    """Compute the fact table's 15 columns from the output of ``join_daily_inputs``."""
    return _to_fact_table(with_price_indicators(inputs, lookbacks=lookbacks))


def _to_fact_table(df: DataFrame) -> DataFrame:
    with_range = df.withColumn("intraday_range_pct", candle_range())
    return with_range.selectExpr(*schemas.column_names(schemas.INDICATORS))


def daily_indicators(
    market: DataFrame,
    ohlc: DataFrame,
    *,
    coins: Coins = None,
    how: str = "left",
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
) -> DataFrame:
    """Build the fact table for the selected coins from both raw tables, excluding null dates."""
    inputs = join_daily_inputs(
        drop_null_dates(filter_coins(market, coins)), filter_coins(ohlc, coins), how
    )
    return fact_rows(inputs, lookbacks)


def compute_indicators_since(
    market: DataFrame,
    ohlc: DataFrame,
    start: date,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
) -> DataFrame:
    """Compute fact rows from ``start`` onward, first pruning earlier rows outside the lookback."""
    in_range = col("date") >= start
    last_affected_date = lead("date", lookbacks.reach).over(coin_date_window())
    inputs = join_daily_inputs(drop_null_dates(market), ohlc.filter(in_range))
    pruned = inputs.withColumn("too_early", last_affected_date < start).filter(
        "too_early IS NOT TRUE"
    )
    return fact_rows(pruned, lookbacks).filter(in_range)


def compute_latest_indicators(
    market: DataFrame, ohlc: DataFrame, lookbacks: Lookbacks = DEFAULT_LOOKBACKS
) -> DataFrame:
    """Compute each coin's latest fact row, using only the rows in its lookback window."""
    recency_window = Window.partitionBy("coin_id").orderBy(desc("date"))
    ranked = join_daily_inputs(drop_null_dates(market), ohlc).withColumn(
        "age", row_number().over(recency_window)
    )
    pruned = ranked.filter(col("age") <= lookbacks.reach + 1)
    return _to_fact_table(
        with_price_indicators(pruned, lookbacks=lookbacks).filter("age = 1")
    )


def recompute_affected_rows(
    series: DataFrame, time_col: str, lookbacks: Lookbacks = DEFAULT_LOOKBACKS
) -> DataFrame:
    """Return the rows affected by a set of changes, with their price indicators recomputed.

    ``series`` has one row per coin and ``time_col``, with changes flagged in ``changed`` and
    ``removed``. Removed rows are excluded from the active rows' windows but are still returned, so
    the result can be upserted directly. Rows before the required lookback are pruned before
    any averages are computed.
    """
    coin_window = Window.partitionBy("coin_id").orderBy(time_col)
    running_window = coin_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = coin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    edit_position = expr("IF(changed OR removed, position, NULL)")
    pruned = (
        series.withColumn("position", count_if(~col("removed")).over(running_window))
        .select(
            "*",
            F.min(edit_position).over(full_window).alias("first_edit"),
            F.max(edit_position).over(running_window).alias("last_edit"),
        )
        .filter(f"position >= first_edit - {lookbacks.reach}")
    )
    indicator_window = Window.partitionBy("coin_id", "removed").orderBy(time_col)
    return (
        with_price_indicators(pruned, indicator_window, lookbacks)
        .filter(f"position <= last_edit + {lookbacks.reach}")
        .drop("changed", "position", "first_edit", "last_edit")
    )
