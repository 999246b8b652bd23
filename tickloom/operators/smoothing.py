"""Exponential smoothing and moving averages over forward-filled prices.

Recursive averages cannot be expressed with a window frame. Instead, each coin's daily series
(bounded at one value per day) is collected into an array, and an Arrow UDF computes each step
vectorized across all series in a batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    datediff,
    expr,
    inline,
    lead,
    lit,
)

from tickloom.operators.bars import drop_null_prices
from tickloom.operators.indicators import (
    coin_date_window,
    with_price_indicators,
    with_returns,
)
from tickloom.schemas import DAY_KEY


def pack_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect ``date`` and each of ``columns`` into date-ordered arrays, one row per coin."""
    days_agg = expr(
        f"sort_array(collect_list(struct(date, {', '.join(columns)}))) AS days"
    )
    array_exprs = (f"days.{column} AS {column}" for column in ("date", *columns))
    return df.groupBy("coin_id").agg(days_agg).selectExpr("coin_id", *array_exprs)


def smooth_exponentially(values: Column, alpha: float) -> Column:
    """Compute the exponential moving average of an array column with smoothing factor ``alpha``."""

    @arrow_udf("array<double>")
    def smooth(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ema = np.array(series.flatten(), dtype=float)
        for step in range(1, lengths.max(initial=0)):
            indices = offsets[:-1][lengths > step] + step
            ema[indices] = ema[indices - 1] + alpha * (ema[indices] - ema[indices - 1])
        return pa.ListArray.from_arrays(offsets, ema)

    return smooth(values)


def compute_exponential_averages(
    prices_df: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute ``ema_<span>`` over each coin's full history, for every day with a price."""
    ema_cols = {
        f"ema_{span}": smooth_exponentially(col("price"), 2 / (span + 1))
        for span in spans
    }
    series_df = pack_series(drop_null_prices(prices_df), ["price"]).withColumns(
        ema_cols
    )
    return series_df.select("coin_id", inline(arrays_zip("date", "price", *ema_cols)))


def compute_wilder_rsi(prices_df: DataFrame, period: int = 14) -> DataFrame:
    """Compute RSI with Wilder's smoothing, seeded with the means of the first ``period`` changes."""

    def compute_wilder_average(column: str) -> Column:
        seed_expr = f"aggregate(slice({column}, 2, {period:d}), 0D, (total, x) -> total + x) / {period:d}"
        tail_expr = f"slice({column}, {period + 2:d}, size({column}))"
        averages = smooth_exponentially(
            expr(f"array_prepend({tail_expr}, {seed_expr})"), 1 / period
        )
        return concat(array_repeat(lit(None).cast("double"), period), averages)

    return (
        pack_series(with_returns(drop_null_prices(prices_df)), ["gain", "loss"])
        .withColumns(
            {
                "avg_gain": compute_wilder_average("gain"),
                "avg_loss": compute_wilder_average("loss"),
            }
        )
        .selectExpr("coin_id", "inline(arrays_zip(date, avg_gain, avg_loss))")
        .filter("date IS NOT NULL")
        .selectExpr(
            "*", "IF(avg_loss > 0, 100 * avg_gain / (avg_gain + avg_loss), NULL) AS rsi"
        )
    )


def forward_fill_prices(prices_df: DataFrame) -> DataFrame:
    """Forward-fill each coin's price over missing days, adding its age and moving averages."""
    days_valid = coalesce(
        datediff(lead("date").over(coin_date_window()), "date"), lit(1)
    )
    filled_df = (
        drop_null_prices(prices_df)
        .withColumn("days_valid", days_valid)
        .selectExpr("*", "explode(sequence(0, days_valid - 1)) AS age")
        .selectExpr(
            "coin_id", "date_add(date, age) AS date", "price", "bigint(age) AS age_days"
        )
    )
    indicators_df = with_price_indicators(filled_df)
    return indicators_df.select(
        *DAY_KEY, "price", "age_days", "avg_price_7d", "avg_price_30d"
    )
