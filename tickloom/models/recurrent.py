"""Per-coin price forecasts from a single GRU trained on the indicator histories of all coins.

Features are computed with window functions, and each history is split into fixed-length sequences.
Each epoch is one Spark job: every shard trains a local copy of the weights, and an aggregation
averages the copies (federated averaging; McMahan et al., 2017). Only the aggregated results are
collected to the driver, and task retries are deterministic. Training stops early when validation
loss stops improving. Inference carries the hidden state through the coin's full history.

Returns are normalized by each coin's recent mean absolute return, so all coins can share one network.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    lag,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.functions.measures import clamp
from tickloom.models.horizon import HORIZON_DAYS, MIN_PRICED_DAYS, with_forecast_dates
from tickloom.operators.indicators import coin_date_window
from tickloom.session import cached, register_pickle_by_value
from tickloom.sources.scratch import materialize

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 48

_FEATURES = {
    "day_move": "change / typical_move",
    "above_short_average": "ln(try_divide(price, avg_price_7d)) / (2 * typical_move)",
    "above_long_average": "ln(try_divide(price, avg_price_30d)) / (4 * typical_move)",
    "week_move": "ln(1 + price_return_7d_pct) / (3 * typical_move)",
    "strength": "(rsi_strength_14d - 50) / 25",
    "day_range": "intraday_range_pct / (3 * typical_move)",
}
_FEATURE_LIMIT = 4.0

# The shard count depends only on the number of sequences, so results are independent of cluster size.
_MIN_SHARDS = 8
_MAX_SHARD_SIZE = 2048
_TRAIN_BATCH_SIZE = 16
_LEARNING_RATE = 0.01

_HOLDOUT_MODULUS = 8
# Stop early after _PATIENCE consecutive epochs in which the relative improvement in validation loss
# is below _MIN_IMPROVEMENT.
_PATIENCE = 2
_MIN_IMPROVEMENT = 0.005

_INFERENCE_BATCH_SIZE = 64


@dataclass(frozen=True)
class GRUNetwork:
    """Gated recurrent unit (Cho et al., 2014) with one output per forecast day and a flat weight vector."""

    inputs: int
    outputs: int
    hidden: int = 12

    def _shapes(self) -> list[tuple[int, int]]:
        gate_size = 3 * self.hidden
        return [
            (self.inputs, gate_size),
            (self.hidden, gate_size),
            (1, gate_size),
            (self.hidden, self.outputs),
        ]

    def _split(self, weights: np.ndarray) -> list[np.ndarray]:
        offsets = np.cumsum([math.prod(shape) for shape in self._shapes()])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, offsets), self._shapes())
        ]

    def initial_weights(self) -> np.ndarray:
        """Return random gate weights and a zeroed output layer, which predicts no price change."""
        rng = np.random.default_rng(0)
        *gate_sizes, output_size = (math.prod(shape) for shape in self._shapes())
        return np.concatenate(
            [rng.normal(0, self.hidden**-0.5, sum(gate_sizes)), np.zeros(output_size)]
        )

    def run(self, weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list]:
        """Run a forward pass on inputs of shape (time, sequence, feature).

        Returns the outputs and the per-step activations needed for backpropagation.
        """
        w_input, w_hidden, bias, w_output = self._split(weights)
        size = self.hidden
        state = np.zeros((inputs.shape[1], size))
        activations = []
        for input_proj in inputs @ w_input + bias:
            hidden_proj = state @ w_hidden
            gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj + hidden_proj)[:, : 2 * size])
            update = gates[:, :size]
            reset = gates[:, size:]
            recurrent_term = hidden_proj[:, 2 * size :]
            candidate = np.tanh(input_proj[:, 2 * size :] + reset * recurrent_term)
            prev_state = state
            state = candidate + update * (state - candidate)
            activations.append(
                (prev_state, update, reset, recurrent_term, candidate, state)
            )
        return np.stack([step[-1] for step in activations]) @ w_output, activations

    def loss(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> float:
        """Return the total Huber loss, ignoring NaN targets."""
        errors = np.abs(self.run(weights, inputs)[0] - targets)
        return np.nansum(np.where(errors < 1, errors**2 / 2, errors - 0.5))

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean Huber loss, ignoring NaN targets."""
        _, w_hidden, _, w_output = self._split(weights)
        outputs, activations = self.run(weights, inputs)
        d_outputs = np.nan_to_num(outputs - targets).clip(-1, 1) / max(
            np.isfinite(targets).sum(), 1
        )

        gradient = np.zeros_like(weights)
        d_w_input, d_w_hidden, d_bias, d_w_output = self._split(gradient)
        d_state = 0.0
        for x, d_output, step in zip(inputs[::-1], d_outputs[::-1], activations[::-1]):
            prev_state, update, reset, recurrent_term, candidate, state = step
            d_state = d_state + d_output @ w_output.T
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj = np.hstack([d_update, d_reset, d_candidate])
            d_hidden_proj = np.hstack([d_update, d_reset, d_candidate * reset])
            d_w_output += state.T @ d_output
            d_w_input += x.T @ d_input_proj
            d_bias += d_input_proj.sum(axis=0)
            d_w_hidden += prev_state.T @ d_hidden_proj
            d_state = d_state * update + d_hidden_proj @ w_hidden.T
        return gradient


def sequences(indicators: DataFrame) -> DataFrame:
    """Split each coin's positive-price days into sequences, numbered from the latest (``age`` 0).

    ``features`` is flattened in date order. ``day`` and ``log_price`` extend into the next
    sequence, which is needed to compute targets for the final days.
    """
    mean_abs_return = avg(F.expr("IF(abs(change) > 0.5, 0.5, abs(change))"))
    features = {
        name: clamp(F.expr(expr), _FEATURE_LIMIT) for name, expr in _FEATURES.items()
    }
    daily_df = (
        indicators.where("price > 0")
        .selectExpr("*", "unix_date(date) AS day", "ln(price) AS log_price")
        .withColumn(
            "change", col("log_price") - lag("log_price").over(coin_date_window())
        )
        .select(
            "*",
            mean_abs_return.over(coin_date_window().rowsBetween(-29, 0)).alias(
                "recent_move"
            ),
            row_number().over(coin_date_window()).alias("position"),
            F.count("*").over(Window.partitionBy("coin_id")).alias("history"),
        )
        .withColumn(
            "typical_move", F.expr("greatest(coalesce(recent_move, 0.03), 1e-4)")
        )
        .withColumn("age", F.expr(f"(history - position) DIV {SEQUENCE_LENGTH}"))
        .withColumns(features)
    )
    step = struct(
        "day", "log_price", "typical_move", array(*features).alias("features")
    )
    return (
        daily_df.groupBy("coin_id", "history", "age")
        .agg(sort_array(collect_list(step)).alias("steps"))
        .withColumn(
            "following", lag("steps").over(Window.partitionBy("coin_id").orderBy("age"))
        )
        .selectExpr(
            "coin_id",
            "history",
            "age",
            "flatten(steps.features) AS features",
            "steps.typical_move AS typical_move",
            "concat(steps.day, coalesce(following.day, array())) AS day",
            "concat(steps.log_price, coalesce(following.log_price, array())) AS log_price",
        )
    )


def train(examples: DataFrame, network: GRUNetwork) -> np.ndarray:
    """Train with early stopping and return the weights with the lowest validation loss.

    Returns the initial weights if the validation set is empty.
    """
    best_weights = weights = network.initial_weights()
    if not (n_examples := examples.count()):
        return best_weights
    n_shards = max(math.ceil(n_examples / _MAX_SHARD_SIZE), _MIN_SHARDS)
    sharded_df = examples.withColumn("id", xxhash64("coin_id", "age")).selectExpr(
        "*",
        f"pmod(id, {n_shards}) AS shard",
        f"pmod(hash(id), {_HOLDOUT_MODULUS}) = 0 AS held_out",
    )
    best_loss, stalled_epochs = math.inf, 0
    with cached(sharded_df.repartition(n_shards, "shard")) as sharded_df:
        for epoch in count():
            val_loss, updated_weights = _epoch(sharded_df, network, weights, epoch)
            stalled_epochs = (
                0
                if val_loss < best_loss * (1 - _MIN_IMPROVEMENT)
                else stalled_epochs + 1
            )
            if val_loss < best_loss:
                best_weights, best_loss = weights, val_loss
            if stalled_epochs == _PATIENCE:
                break
            weights = updated_weights
    return best_weights


def forecast_recurrent(
    indicators: DataFrame, horizon: int = HORIZON_DAYS, min_days: int = MIN_PRICED_DAYS
) -> DataFrame:
    """Train the GRU and forecast ``horizon`` days from each coin's last positive price.

    Coins with fewer than ``min_days`` positive prices get no forecast.
    """
    network = GRUNetwork(len(_FEATURES), horizon)
    examples = materialize(sequences(indicators), "sequences")
    weights = train(examples, network)

    @pandas_udf("array<double>")
    def predict_returns(features: pd.Series) -> pd.Series:
        outputs = []
        for batch in _iter_batches(features, _INFERENCE_BATCH_SIZE):
            step_outputs, _ = network.run(weights, _build_inputs(batch))
            last_step = batch.map(len).to_numpy() // network.inputs - 1
            outputs.extend(step_outputs[last_step, np.arange(len(batch))])
        return pd.Series(outputs)

    sorted_sequences_expr = "sort_array(collect_list(struct(-age, features)))"
    histories_df = (
        examples.where(col("history") >= min_days)
        .groupBy("coin_id")
        .agg(
            F.expr(f"flatten({sorted_sequences_expr}.features) AS features"),
            F.expr("date_from_unix_date(max(element_at(day, -1))) AS last_date"),
            F.expr("exp(min_by(element_at(log_price, -1), age)) AS last_price"),
            F.expr("min_by(element_at(typical_move, -1), age) AS typical_move"),
        )
    )
    predictions_df = histories_df.withColumn("moves", predict_returns("features"))
    return with_forecast_dates(predictions_df, horizon).selectExpr(
        "coin_id",
        "forecast_date",
        "step AS horizon_days",
        "last_price",
        "last_price * exp(moves[step - 1] * typical_move * sqrt(step)) AS price_pred",
    )


def _epoch(
    sharded_df: DataFrame, network: GRUNetwork, start: np.ndarray, epoch: int
) -> tuple[float, np.ndarray]:
    """Run one epoch of Adam on each shard, beginning from the ``start`` weights.

    Returns the validation loss at ``start`` and the size-weighted average of the updated shard weights.
    """

    def iter_minibatches(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in _iter_batches(rows, _TRAIN_BATCH_SIZE):
            inputs = _build_inputs(batch["features"])
            yield inputs, _build_targets(batch, network.outputs)[: len(inputs)]

    def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
        weights = start.copy()
        first_moment = 0.0
        second_moment = 0.0
        shuffled_pdf = shard.sort_values("id").sample(frac=1, random_state=epoch)
        val_pdf = shuffled_pdf[shuffled_pdf["held_out"]]
        train_pdf = shuffled_pdf[~shuffled_pdf["held_out"]]
        val_loss = sum(
            network.loss(start, *batch) for batch in iter_minibatches(val_pdf)
        )
        for step, batch in enumerate(iter_minibatches(train_pdf), start=1):
            gradient = network.gradient(weights, *batch)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
        result_pdf = pd.DataFrame(
            {"weight": weights, "size": len(shard), "loss": float(val_loss)}
        )
        return result_pdf.reset_index(names="position")

    averaged_df = (
        sharded_df.groupBy("shard")
        .applyInPandas(
            train_shard, "position INT, weight DOUBLE, size INT, loss DOUBLE"
        )
        .groupBy("position")
        .agg(F.expr("sum(weight * size) / sum(size)"), F.sum("loss"))
    )
    # Round to float32 to remove noise from summation order and keep reruns reproducible.
    _, weights, val_loss = (
        np.array(sorted(averaged_df.collect()), np.float32).astype(float).T
    )
    return val_loss[0], weights.copy()


def _iter_batches(
    rows: pd.Series | pd.DataFrame, size: int
) -> Iterator[pd.Series | pd.DataFrame]:
    return (rows.iloc[start : start + size] for start in range(0, len(rows), size))


def _build_inputs(features: pd.Series) -> np.ndarray:
    """Stack feature sequences into a zero-padded array of shape (time, sequence, feature)."""
    max_length = features.map(len).max() // len(_FEATURES)
    inputs = np.zeros((max_length, len(features), len(_FEATURES)))
    for i, flat_features in enumerate(features):
        steps = flat_features.reshape(-1, len(_FEATURES))
        inputs[: len(steps), i] = steps
    return inputs


def _build_targets(batch: pd.DataFrame, horizon: int) -> np.ndarray:
    """Return forward log returns divided by ``typical_move * sqrt(days_ahead)``, or NaN if unavailable."""
    targets = np.full((SEQUENCE_LENGTH, len(batch), horizon), np.nan)
    days_ahead = np.arange(1, horizon + 1)
    for i, sequence in enumerate(batch.itertuples()):
        day = sequence.day
        log_price = sequence.log_price
        length = len(sequence.typical_move)
        target_days = day[:length, None] + days_ahead
        indices = np.minimum(day.searchsorted(target_days), len(day) - 1)
        returns = np.where(
            day[indices] == target_days,
            log_price[indices] - log_price[:length, None],
            np.nan,
        )
        targets[:length, i] = returns / (
            sequence.typical_move[:, None] * np.sqrt(days_ahead)
        )
    return targets
