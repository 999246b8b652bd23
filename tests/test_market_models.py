"""Tests for market-wide approximations and models, using exact results and holdout data."""

from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.support import (
    assert_same_rows,
    daily_series,
    day,
    make_market_df,
    ohlc,
    run_reference_sql,
    values,
)
from tickloom.errors import ConvergenceError
from tickloom.models import large_moves, recurrent, similarity
from tickloom.models.clusters import cluster_coins
from tickloom.models.similarity import similar_coins
from tickloom.operators.indicators import daily_indicators
from tickloom.plans import forecasts, quality
from tickloom.plans import market as market_plans


def unit_vectors(returns: pd.DataFrame) -> pd.DataFrame:
    centred = returns.sub(returns.mean(axis=1), axis=0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def make_unit_vectors(points) -> pd.DataFrame:
    return unit_vectors(
        pd.DataFrame(points, index=[f"coin{n:04}" for n in range(len(points))])
    )


def make_vectors_df(spark, vectors: pd.DataFrame):
    rows = list(zip(vectors.index, vectors.to_numpy().tolist()))
    return spark.createDataFrame(rows, "coin_id STRING, vector ARRAY<DOUBLE>")


def make_fact_df(spark, series):
    rows = [
        row
        for n, prices in enumerate(series)
        for row in daily_series(f"coin{n:04}", prices)
    ]
    return daily_indicators(make_market_df(spark, *rows), ohlc(spark))


@pytest.fixture(scope="module")
def sample_vectors(data_dir):
    daily_pdf = run_reference_sql("latest_per_day", data_dir).to_pandas()
    prices = daily_pdf.pivot(index="coin_id", columns="date", values="price").iloc[
        :, -31:
    ]
    returns = prices[(prices > 0).all(axis=1)].pct_change(axis=1).iloc[:, 1:]
    return unit_vectors(returns[returns.std(axis=1) > 1e-9])


def mean_correlation_gap(neighbours: pd.DataFrame, vectors: pd.DataFrame) -> float:
    """Validate the neighbours and return their mean correlation shortfall versus exact search."""
    exact_corr = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(exact_corr, -np.inf)
    k = min(5, len(vectors) - 1)
    neighbours = neighbours.sort_values(
        ["coin_id", "correlation", "similar_coin_id"], ascending=[1, 0, 1]
    )
    assert list(neighbours["place"]) == list(range(1, k + 1)) * len(vectors)
    assert not neighbours.duplicated(["coin_id", "similar_coin_id"]).any()
    pairs = tuple(
        vectors.index.get_indexer(neighbours[column])
        for column in ("coin_id", "similar_coin_id")
    )
    np.testing.assert_allclose(neighbours["correlation"], exact_corr[pairs], atol=1e-9)
    return np.sort(exact_corr)[:, -k:].mean() - neighbours["correlation"].mean()


def assert_converged(
    assignments: pd.DataFrame, vectors: pd.DataFrame, num_clusters: int
) -> None:
    assignments = assignments.set_index("coin_id").loc[vectors.index]
    centroids = vectors.groupby(assignments["cluster_id"]).mean()
    assert list(centroids.index) == list(range(num_clusters))
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(assignments)), assignments["cluster_id"]
    ]
    np.testing.assert_allclose(assignments["distance"], assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances - distances.min(axis=1) > 1e-6) <= 0.01


def test_similarity_search_uses_blocking_for_small_inputs(
    spark, data_dir, sample_vectors
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with mock.patch.object(
        similarity, "_blocks", wraps=similarity._blocks
    ) as blocks_spy:
        neighbours = market_plans.approx_similar_coins(spark, data_dir).toPandas()
    assert blocks_spy.call_args.args[3] > 1
    assert mean_correlation_gap(neighbours, sample_vectors) <= 0.015
    (new_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert new_path.name.startswith("neighbours")
    subset = sample_vectors.iloc[:3]
    assert (
        mean_correlation_gap(
            similar_coins(make_vectors_df(spark, subset)).toPandas(), subset
        )
        < 1e-9
    )


def test_similarity_search_meets_tolerance_with_many_duplicate_vectors(spark):
    points = np.random.default_rng(0).normal(size=(2400, 30))
    points[:800] = points[0]
    vectors = make_unit_vectors(points)
    neighbours = similar_coins(
        make_vectors_df(spark, vectors), block_size=64
    ).toPandas()
    assert mean_correlation_gap(neighbours, vectors) <= 0.02


def test_similarity_search_raises_when_tolerance_is_not_met(spark):
    vectors = make_unit_vectors(np.random.default_rng(0).normal(size=(400, 30)))
    with pytest.raises(ConvergenceError):
        similar_coins(make_vectors_df(spark, vectors), block_size=12, max_orderings=8)


def test_clustering_converges_and_is_independent_of_row_order_and_partitioning(
    spark, data_dir, sample_vectors
):
    assert_converged(
        market_plans.coin_clusters(spark, data_dir).toPandas(), sample_vectors, 8
    )
    vectors = make_unit_vectors(np.random.default_rng(0).normal(size=(600, 30)))
    assignments_df = cluster_coins(make_vectors_df(spark, vectors))
    assert_converged(assignments_df.toPandas(), vectors, 8)
    assert_same_rows(
        cluster_coins(make_vectors_df(spark, vectors[::-1]).repartition(3)),
        assignments_df,
    )


@pytest.mark.parametrize("distinct", [1, 3, 9])
def test_duplicate_vectors_do_not_produce_empty_clusters(spark, distinct):
    points = np.random.default_rng(0).normal(size=(distinct, 30))
    vectors = make_unit_vectors(np.vstack([points, np.repeat(points[:1], 50, axis=0)]))
    assignments = cluster_coins(make_vectors_df(spark, vectors)).toPandas()
    assert_converged(assignments, vectors, min(distinct, 8))


def test_monthly_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT date_trunc('month', date)::DATE AS month, list(daily_return_pct) AS returns
        FROM result WHERE daily_return_pct IS NOT NULL GROUP BY month
    """
    months = run_reference_sql("daily_returns", data_dir, query).to_pydict()
    returns = dict(zip(months["month"], map(np.sort, months["returns"])))
    quantiles = market_plans.approx_return_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 7 * len(returns)
    for month, percentile, count, value in quantiles:
        ranks = 1 + np.flatnonzero(returns[month] == value)
        assert count == len(returns[month])
        assert np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1


def test_approx_distinct_coin_and_bar_counts_are_within_tolerance(spark, data_dir):
    log_pdf = pq.read_table(f"{data_dir}/market_hourly.parquet").to_pandas()
    period_starts = {
        "day": log_pdf["date"],
        "month": log_pdf["date"].map(lambda date: date.replace(day=1)),
    }
    estimates = quality.approx_log_redundancy(spark, data_dir).collect()
    assert len(estimates) == sum(dates.nunique() for dates in period_starts.values())
    for period, start, row_count, coin_count, bar_count in estimates:
        period_pdf = log_pdf[period_starts[period] == start]
        assert row_count == len(period_pdf)
        assert coin_count == approx(period_pdf["coin_id"].nunique(), rel=0.03)
        assert bar_count == approx(
            len(period_pdf.drop_duplicates(["coin_id", "hour_ts"])), rel=0.03
        )


def test_classifier_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir):
    scored_df = forecasts.large_move_classifier(spark, data_dir)
    labels_query = """
        SELECT coin_id, date, abs(next - price) / price > 0.05 * (1 + 1e-9) AS large_move
        FROM (SELECT *, lead(price) OVER (PARTITION BY coin_id ORDER BY date) AS next FROM result)
        WHERE price > 0 AND next IS NOT NULL AND date >= '2025-01-01'
    """
    expected = run_reference_sql("latest_per_day", data_dir, labels_query)
    assert_same_rows(scored_df.drop("probability"), expected)
    scored_pdf = scored_df.toPandas()
    positives, negatives = (
        scored_pdf["probability"][scored_pdf["large_move"] == label]
        for label in (True, False)
    )
    assert np.mean(positives.to_numpy()[:, None] > negatives.to_numpy()) > 0.7
    assert scored_pdf["probability"].mean() == approx(
        scored_pdf["large_move"].mean(), abs=0.03
    )


def test_classifier_has_no_lookahead_bias(spark):
    series = np.exp(np.random.default_rng(0).normal(0, 0.05, (5, 80)).cumsum(axis=1))
    shocked_series = series * np.where(np.arange(80) > 60, 3, 1)
    baseline_df, shocked_df = (
        large_moves.predict_large_moves(make_fact_df(spark, prices.tolist()), day(60))
        for prices in (series, shocked_series)
    )
    split_date_filter = f"date = '{day(60)}'"
    expected = values(baseline_df.where(split_date_filter), "coin_id", "probability")
    assert (
        values(shocked_df.where(split_date_filter), "coin_id", "probability")
        == expected
    )


def test_classifier_falls_back_to_base_rate_for_single_class(spark):
    scored_df = large_moves.predict_large_moves(
        make_fact_df(spark, [[1.0] * 12]), day(9)
    )
    assert values(scored_df, "probability") == approx([0.1, 0.1], abs=1e-6)


def test_gru_gradient_matches_finite_differences():
    network = recurrent.GRUNetwork(inputs=2, outputs=3, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights()))
    inputs = rng.normal(size=(6, 2, 2))
    targets = rng.normal(size=(6, 2, 3))
    targets[4:, 1] = np.nan

    def huber_loss(trial_weights):
        errors = np.abs(network.run(trial_weights, inputs)[0] - targets)
        return np.nanmean(np.where(errors < 1, errors**2 / 2, errors - 0.5))

    steps = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (huber_loss(weights + step) - huber_loss(weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.gradient(weights, inputs, targets), numerical_gradient, atol=1e-8
    )


def test_gru_learns_shared_cycle_across_phase_shifted_series(spark):
    rng = np.random.default_rng(0)
    phases = rng.uniform(0, 7, (300, 1))
    levels = rng.uniform(-15, 10, (300, 1))
    noise = rng.normal(0, 0.003, (300, 114))
    series = np.exp(levels + 0.1 * np.sin(np.arange(114) / 3 + phases) + noise)
    history = series[:, :100]
    holdout = series[:, 100:]
    forecast_df = recurrent.forecast_recurrent(make_fact_df(spark, history.tolist()))
    predictions = [
        price
        for *_, price in values(forecast_df, "coin_id", "forecast_date", "price_pred")
    ]
    mape = np.abs(np.reshape(predictions, holdout.shape) / holdout - 1).mean()
    assert mape < 0.5 * np.abs(history[:, -1:] / holdout - 1).mean()


def test_training_returns_weights_with_lowest_validation_loss(spark):
    sequences_df = recurrent.sequences(make_fact_df(spark, [[1.0, 2.0]] * 30))
    losses, shard_counts = [9, 7, 8, 5, 6, 7, 1], []

    def fake_epoch(sharded_df, _network, _weights, epoch):
        shard_counts.append(sharded_df.select("shard").distinct().count())
        return losses[epoch], np.array([epoch + 1])

    with mock.patch.object(recurrent, "_epoch", fake_epoch):
        assert recurrent.train(sequences_df, recurrent.GRUNetwork(6, 14)).tolist() == [
            3
        ]
    assert len(shard_counts) == 6 and min(shard_counts) > 4


def test_gru_forecast_does_not_truncate_long_history(spark):
    def make_long_memory_weights(_examples, network):
        weights = network.initial_weights()
        _, _, bias, output_weights = network._split(weights)
        bias[0, : network.hidden], output_weights[:] = 5, 0.1
        return weights

    shared_tail = [1.0, 1.1] * 75
    indicators_df = make_fact_df(
        spark,
        [[1.0, 1.1] * 10 + shared_tail, np.linspace(9, 1, 20).tolist() + shared_tail],
    )
    with mock.patch.object(recurrent, "train", make_long_memory_weights):
        first_pred, second_pred = values(
            recurrent.forecast_recurrent(indicators_df, horizon=1), "price_pred"
        )
    assert second_pred - first_pred > 1e-5


def test_sample_forecasts_cover_14_days_and_stay_near_last_price(spark, data_dir):
    forecast_df = forecasts.forecast_sequence_model(spark, data_dir)
    calendar_query = """
        SELECT coin_id, last + unnest(range(1, 15))::INT AS forecast_date, last_price
        FROM (
            SELECT coin_id, max(date) AS last, arg_max(price, date) AS last_price
            FROM result WHERE price > 0 GROUP BY coin_id HAVING count(*) >= 10
        )
    """
    expected = run_reference_sql("latest_per_day", data_dir, calendar_query)
    assert_same_rows(forecast_df.select(*expected.column_names), expected)
    abs_log_returns = np.abs(
        values(forecast_df.selectExpr("ln(price_pred / last_price) AS move"), "move")
    )
    assert 0 < np.median(abs_log_returns) < 0.05
