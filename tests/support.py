"""Helpers for building small test inputs and comparing results."""

import json
import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.plans.sql import build_statement
from tickloom.sources.datasets import INPUT_SCHEMAS, create_local_df
from tickloom.sources.tables import StagedWrite, StoredTable

NAN = float("nan")

DAY_ZERO = date(2024, 1, 1)
T0 = 1_704_067_200_000


def day(day_offset: int) -> date:
    return DAY_ZERO + timedelta(days=int(day_offset))


def run(day_offset: int) -> datetime:
    """Return the timestamp of the daily 02:00 run, ``day_offset`` days after DAY_ZERO."""
    return datetime(2024, 1, 1, 2) + timedelta(days=day_offset)


def millis_to_datetime(millis: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=millis)


def sample(coin: str, at: int, price, cap=1.0, volume=1.0) -> tuple:
    """Build a market row ``at`` milliseconds after T0."""
    return (T0 + at, price, cap, volume, coin, millis_to_datetime(T0 + at).date())


def candle(coin: str, at: int, *prices) -> tuple:
    """Build an OHLC candle row ``at`` milliseconds after T0."""
    return (T0 + at, *prices, coin, millis_to_datetime(T0 + at).date())


def bar(coin: str, at: int, price, cap=1.0, volume=1.0) -> tuple:
    """Build an hourly bar whose last tick is ``at`` milliseconds after T0."""
    return (
        millis_to_datetime(T0 + at - at % HOUR_MS),
        *sample(coin, at, price, cap, volume),
    )


def daily_series(coin: str, prices: Sequence) -> list[tuple]:
    """Build market rows at midnight on consecutive days."""
    return [
        sample(coin, day_offset * DAY_MS, price)
        for day_offset, price in enumerate(prices)
    ]


def make_prices_df(spark: SparkSession, **prices_by_coin: Sequence) -> DataFrame:
    """Build a DataFrame of consecutive daily prices, with one keyword argument per coin."""
    rows = [
        (coin, day(day_offset), None if price is None else float(price))
        for coin, prices in prices_by_coin.items()
        for day_offset, price in enumerate(prices)
    ]
    return create_local_df(spark, rows, "coin_id STRING, date DATE, price DOUBLE")


def chart_body(points: Sequence[tuple]) -> str:
    """Build chart JSON from (ms after T0, price) points, each with market cap 10 and volume 1."""
    return json.dumps(
        {
            "prices": [[T0 + offset_ms, price] for offset_ms, price in points],
            "market_caps": [[T0 + offset_ms, 10] for offset_ms, _ in points],
            "total_volumes": [[T0 + offset_ms, 1] for offset_ms, _ in points],
        }
    )


def response(
    fetch_id: int, coin: str, body, at: int = 0, status=200, run_ts=None
) -> tuple:
    """Build a row for an API response received ``at`` milliseconds after T0."""
    return (fetch_id, run_ts or run(0), coin, T0 + at, status, body)


def make_responses_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schemas.RESPONSES)


def make_market_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schemas.MARKET_DAILY)


def ohlc(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schemas.OHLC)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_reference_sql(
    name: str, data_dir: str, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run ``outer_query`` in DuckDB, with the named SQL file as the ``result`` CTE."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            f"WITH result AS ({build_statement(name)}) {outer_query}"
        ).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    float_columns = [
        field.name for field in left.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in left.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in exact_columns:
        assert left[name].to_pylist() == right[name].to_pylist(), name
    for name in float_columns:
        assert left[name].is_null().equals(right[name].is_null()), name
        # Prices can be as small as 1e-10, so an absolute tolerance is only safe for ratios.
        is_ratio = name.startswith(("rsi", "correlation", "beta", "phi"))
        np.testing.assert_allclose(
            left[name].to_numpy(),
            right[name].to_numpy(),
            rtol=1e-7,
            atol=1e-11 if is_ratio else 0,
            err_msg=name,
        )


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before_publishing(*tables: StoredTable) -> Iterator[None]:
    """Make writes to these tables crash after staging their files but before publishing."""
    original_publish = StagedWrite.publish

    def publish_or_crash(staged_write: StagedWrite, *args, **kwargs) -> None:
        if any(staged_write.table.path == table.path for table in tables):
            raise SimulatedCrash(staged_write.table.path)
        original_publish(staged_write, *args, **kwargs)

    with mock.patch.object(StagedWrite, "publish", publish_or_crash):
        yield


def read_latest_write(table: StoredTable) -> DataFrame:
    """Read only the files produced by the table's latest write."""
    state = table.state()
    folders = state.folders(state.partitions)
    return table.scan(
        name for name in folders if name.startswith(f"write-{state.version:010}")
    )


def remove_superseded(table: StoredTable) -> None:
    """Delete superseded data directories, which is always safe for a table private to a test."""
    for folder in table.superseded_folders():
        shutil.rmtree(folder)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return the rows in one partition, plus a second partition whose task fails."""
    return df.coalesce(1).union(
        df.repartition(1).filter("assert_true(rand() > 2) IS NULL")
    )
