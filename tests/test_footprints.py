"""Test the jobs' memory and shuffle footprint per tick. All API responses are synthetic."""

from collections.abc import Iterator
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.support import chart_body, response, make_responses_df, values
from tickloom.functions.epoch import DAY_MS
from tickloom.jobs import ingest
from tickloom.operators import payloads
from tickloom.streaming import intraday

CALLS, TICKS_PER_CALL = 12, 288
# A tick is a timestamp and three measures, of eight bytes each.
MAX_BYTES_PER_TICK = 40


def polls(spark: SparkSession) -> DataFrame:
    """Build one API response per coin, each containing a day of five-minute ticks."""
    offsets_ms = range(0, DAY_MS, DAY_MS // TICKS_PER_CALL)
    prices = np.random.default_rng(0).random((CALLS, TICKS_PER_CALL))
    bodies = enumerate(chart_body(list(zip(offsets_ms, series))) for series in prices)
    return make_responses_df(
        spark,
        *(
            response(fetch_id, f"coin{fetch_id}", body, DAY_MS)
            for fetch_id, body in bodies
        ),
    )


@pytest.fixture
def cached_bytes() -> Iterator[list[int]]:
    """Record the size in bytes of the cached API calls that each micro-batch expands into ticks."""
    sizes = []

    def measure_and_expand(calls: DataFrame) -> DataFrame:
        plan = calls.select("*")._jdf.queryExecution().optimizedPlan()
        sizes.append(int(plan.stats().sizeInBytes()))
        return payloads.chart_samples(calls)

    with mock.patch.object(intraday, "chart_samples", measure_and_expand):
        yield sizes


def test_bar_stream_cache_stays_within_per_tick_budget(spark, warehouse, cached_bytes):
    live_table = intraday.live_hourly_bars(polls(spark), warehouse)
    live_table.apply_batch(live_table.stream)
    assert values(live_table.table.read(), "tick_count") == [12] * 24 * CALLS
    assert 0 < sum(cached_bytes) < MAX_BYTES_PER_TICK * CALLS * TICKS_PER_CALL


def test_tick_stream_cache_stays_within_per_tick_budget(spark, warehouse, cached_bytes):
    live_table = intraday.live_ticks(polls(spark), warehouse)
    live_table.apply_batch(live_table.stream)
    assert live_table.table.read().count() == CALLS * TICKS_PER_CALL
    assert 0 < sum(cached_bytes) < MAX_BYTES_PER_TICK * CALLS * TICKS_PER_CALL


def test_single_partition_input_is_distributed_across_tasks(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    single_partition_df = polls(session).coalesce(1)
    with ingest.screened_calls(
        single_partition_df, warehouse.rejected_by_tick_stream
    ) as calls:
        ticks = payloads.chart_samples(calls)
        partition_counts = values(ticks.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_counts) == CALLS * TICKS_PER_CALL
    assert max(partition_counts) <= sum(partition_counts) / 3


def test_hourly_load_deduplicates_without_shuffling_valid_response_bodies(
    spark, warehouse
):
    with mock.patch.object(
        ingest, "distinct_calls", wraps=payloads.distinct_calls
    ) as distinct_calls_spy:
        ingest.load_market_hourly(polls(spark).union(polls(spark)), warehouse)
    (shuffle_input_df,) = distinct_calls_spy.call_args.args
    assert values(warehouse.market_hourly.read(), "volume") == [12.0] * 24 * CALLS
    assert values(shuffle_input_df, "body") == [None] * 2 * CALLS
