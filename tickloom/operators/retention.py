"""Per-coin row retention for the raw tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tickloom.functions.measures import nan_to_null

RETENTION_ROWS = 730


def keep_latest(df: DataFrame, rows_kept: int = RETENTION_ROWS) -> DataFrame:
    """Keep the latest ``rows_kept`` rows per coin. Duplicates count toward the limit.

    Rows are ordered by timestamp with the other columns as tiebreakers, so the result is
    deterministic. Spark also applies the limit before the shuffle, so each task emits at most
    ``rows_kept`` rows per coin regardless of skew.
    """
    order_cols = [
        "timestamp",
        *(name for name in df.columns if name not in ("coin_id", "timestamp")),
    ]
    recency_window = Window.partitionBy("coin_id").orderBy(*map(desc, order_cols))
    ranked = nan_to_null(df).withColumn("age", row_number().over(recency_window))
    return ranked.filter(col("age") <= rows_kept).drop("age")
