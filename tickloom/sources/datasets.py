"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

INPUT_SCHEMAS = {
    "chart_payloads": schemas.RESPONSES,
    "candle_payloads": schemas.RESPONSES,
    "intraday_payloads": schemas.RESPONSES,
    "market_daily": schemas.MARKET_DAILY,
    "market_trends": schemas.MARKET_DAILY,
    "ohlc": schemas.OHLC,
    "market_hourly": schemas.MARKET_HOURLY,
    "market_loads": schemas.MARKET_LOADS,
    "ohlc_loads": schemas.OHLC_LOADS,
    "forecast_log": schemas.FORECASTS,
    "alert_log": schemas.ALERTS,
    "coin_lists": schemas.COIN_LISTS,
}

# Cap the files per micro-batch so that a stream interrupted during a backlog loses little work.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file stream source rejects a single file path but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path_glob)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid a Python worker."""
    if not rows:
        return no_rows(spark, schema)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=schemas.column_names(schema)), schema
    )
