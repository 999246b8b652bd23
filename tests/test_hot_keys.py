"""Tests that skew-handling operators, which split large groups, match single-task results."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import T0, make_market_df, sample, values
from tickloom.operators.ordering import rank_descending, compute_exact_medians
from tickloom.operators.retention import keep_latest
from tickloom.operators.rows import broadcast_if_small, salted_join
from tickloom.sources.datasets import create_local_df
from tickloom.sources.scratch import materialize


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "odd": rng.normal(size=501),
        "even": rng.normal(size=500) * 1e-9,
        "tied": np.concatenate([np.zeros(300), rng.normal(size=300)]),
        "one_bin": 1 + rng.random(400) * 1e-6,
        "far_apart": np.array([-1e300, -5e-324, 1e10, 1e300]),
        "single": np.array([-3.0]),
    }


def make_groups_df(session, groups):
    rows = [
        (name, float(value))
        for name, group_values in groups.items()
        for value in group_values
    ]
    return create_local_df(session, rows, "name STRING, value DOUBLE")


def test_medians_are_exact(spread, groups):
    medians_df = compute_exact_medians(
        make_groups_df(spread, groups), ["name"], "value", "median"
    )
    assert dict(values(medians_df, "name", "median")) == {
        name: np.median(group_values) for name, group_values in groups.items()
    }


def test_ranking_spans_partitions_and_gives_ties_equal_rank(spread, groups):
    ranked_df = rank_descending(
        make_groups_df(spread, groups), ["name"], "value", "rank"
    )
    assert set(values(ranked_df, "name", "value", "rank")) == {
        (name, value, 1 + (group_values > value).sum())
        for name, group_values in groups.items()
        for value in group_values
    }


def test_keep_latest_prunes_hot_key_before_shuffle_without_losing_rows(spread, capsys):
    hot_key_rows = [sample("hot", offset_ms, 1.0) for offset_ms in range(400)]
    duplicates = [sample("hot", 399, 1.0), sample("hot", 398, 2.0)]
    market_df = materialize(
        make_market_df(spread, *hot_key_rows, *duplicates, sample("quiet", 0, None)),
        "market",
    )
    latest_df = keep_latest(market_df, rows_kept=3)
    latest_df.explain()
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*, 3, Partial", capsys.readouterr().out
    )
    assert values(latest_df, "coin_id", "timestamp", "price") == [
        ("hot", T0 + 398, 2.0),
        ("hot", T0 + 399, 1.0),
        ("hot", T0 + 399, 1.0),
        ("quiet", T0, None),
    ]


def test_salted_join_distributes_hot_key_and_matches_each_row_once(spread):
    skewed_df = spread.range(900).selectExpr(
        "id", "IF(id < 890, 'hot', 'unknown') AS coin_id"
    )
    lookup_df = create_local_df(
        spread, [("hot", 1), ("unlisted", 2)], "coin_id STRING, days INT"
    )
    joined_df = salted_join(skewed_df, lookup_df, "coin_id", "id", "left")
    joined_df = joined_df.withColumn("task", spark_partition_id())
    assert values(joined_df, "id", "days") == [
        (n, 1 if n < 890 else None) for n in range(900)
    ]
    assert len(set(values(joined_df.filter("days = 1"), "task"))) >= 4


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5, True), (4, False)])
def test_broadcasts_only_within_row_limit(spread, capsys, limit, is_broadcast):
    joined_df = spread.range(10).join(broadcast_if_small(spread.range(5), limit), "id")
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert values(joined_df, "id") == [0, 1, 2, 3, 4]
