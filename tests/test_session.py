"""Tests for concurrency and caching in a shared SparkSession, and for task serialization."""

import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import spark_partition_id

from tests.support import values
from tickloom.models import recurrent, similarity, trend
from tickloom.session import cached, cached_in_blocks, run_concurrently


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    completed_steps = []

    def slow_step():
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed_steps == ["slow"]


def test_cached_unpersists_and_restores_config_on_error(spark):
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(conf_key)
    df = spark.range(3)
    with pytest.raises(RuntimeError), cached(df):
        assert df.storageLevel.useDisk
        raise RuntimeError
    assert not df.storageLevel.useDisk
    assert spark.conf.get(conf_key) == original_value


def test_cached_disables_compression_regardless_of_session_config(spark):
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    session = spark.newSession()
    session.conf.set(conf_key, "true")
    with cached(session.range(10_000)) as cached_df:
        assert cached_df.count() == 10_000
        plan = cached_df.select("*")._jdf.queryExecution().optimizedPlan()
        batch = plan.cacheBuilder().cachedColumnBuffers().first()
        assert len(batch.buffers()[0]) >= 8 * batch.numRows()
    assert session.conf.get(conf_key) == "true"


@pytest.mark.parametrize("keys", [1, 1000])
def test_cached_partition_size_stays_bounded_as_row_count_grows(spark, keys):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    original_value = session.conf.get(conf_key)
    for row_count in (1_000_000, 3_000_000):
        df = session.range(0, row_count, 1, 12).selectExpr(
            f"id % {keys} AS key", "xxhash64(id)"
        )
        with cached_in_blocks(df, "key") as cached_df:
            assert session.conf.get(conf_key) == original_value
            partition_sizes = values(
                cached_df.groupBy(spark_partition_id()).count(), "count"
            )
        assert cached_df.columns == df.columns
        assert not cached_df.storageLevel.useDisk
        assert sum(partition_sizes) == row_count
        assert max(partition_sizes) < 900_000


def test_task_code_deserializes_without_package_installed():
    pickled = cloudpickle.dumps(
        [
            trend._fit_coins,
            similarity._find_nearest_neighbours,
            recurrent.GRUNetwork(1, 1),
        ]
    )
    load_script = "import pickle, sys; sys.modules['tickloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled, check=True, timeout=120
    )
