"""Approximate nearest-neighbour search for the most correlated coins, avoiding an all-pairs comparison.

Return vectors are sorted by random-hyperplane locality-sensitive hash (LSH) signatures, which places
similar vectors close together, and are then compared within equal-sized blocks. Blocks are assigned
by sort position rather than hash value, so identical vectors cannot cause skew. More orderings are
added until the results for a sample of coins are within tolerance of an exact search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    xxhash64,
)

from tickloom.errors import ConvergenceError
from tickloom.operators.ordering import with_exclusive_prefix_sum
from tickloom.session import register_pickle_by_value
from tickloom.sources.datasets import no_rows
from tickloom.sources.scratch import Materializer, materialize, workspace

register_pickle_by_value(__name__)

_PAIRS_SCHEMA = "coin_id STRING, similar_coin_id STRING, correlation DOUBLE"
_SIGNATURE_BITS = 48
_INITIAL_ORDERINGS = 8
_MIN_BLOCKS = 4


def similar_coins(
    vectors: DataFrame,
    neighbours: int = 5,
    tolerance: float = 0.015,
    block_size: int = 512,
    sample_size: int = 256,
    max_orderings: int = 512,
) -> DataFrame:
    """Return each coin's approximate nearest neighbours, ranked by ``place``, with exact correlations.

    ``vectors`` must contain unit vectors. ``tolerance`` is the maximum gap in mean correlation
    compared with an exact search. The gap is estimated on a random sample and must be at least two
    standard errors below the tolerance. Raises ``ConvergenceError`` if this is not achieved after
    ``max_orderings`` orderings.
    """
    min_block_size = neighbours + 1
    if block_size < 2 * min_block_size:
        raise ValueError("half a block must hold a coin and all of its neighbours")
    top_k_df = _best(no_rows(vectors.sparkSession, _PAIRS_SCHEMA), neighbours)
    with workspace(vectors.sparkSession, "similar-coins") as store:
        vectors = store(vectors)
        count = vectors.count()
        if count < 2:
            return top_k_df
        n_blocks = max(
            math.ceil(count / block_size), min(_MIN_BLOCKS, count // min_block_size)
        )
        sample_pdf = (
            vectors.orderBy(xxhash64("coin_id"), "coin_id")
            .limit(sample_size)
            .toPandas()
        )
        exact_means = _mean_correlations(
            _find_exact_neighbours(sample_pdf, vectors, neighbours)
        )
        in_sample = col("coin_id").isin(sample_pdf["coin_id"].tolist())

        orderings = range(_INITIAL_ORDERINGS)
        while True:
            candidates_df = _search_blocks(
                _blocks(vectors, orderings, count, n_blocks, store), neighbours
            )
            top_k_df = store(
                _best(top_k_df.drop("place").union(candidates_df), neighbours)
            )
            gaps = exact_means - _mean_correlations(top_k_df.where(in_sample))
            gap_upper_bound = gaps.mean() + 2 * gaps.sem() * math.sqrt(
                1 - len(sample_pdf) / count
            )
            if gap_upper_bound <= tolerance:
                return materialize(top_k_df, "neighbours")
            if orderings.stop >= max_orderings:
                raise ConvergenceError(
                    f"similar coins stay {gap_upper_bound:.3f} below the best correlation"
                )
            orderings = range(orderings.stop, 2 * orderings.stop)


def _blocks(
    vectors: DataFrame, orderings: range, count: int, n_blocks: int, store: Materializer
) -> DataFrame:
    """Return one row per coin and ordering, with the ``block`` assigned by its sort position."""

    @pandas_udf("array<bigint>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        points = np.stack(batch)
        shape = (len(orderings), points.shape[1], _SIGNATURE_BITS)
        planes = np.random.default_rng(orderings.start).standard_normal(shape)
        bit_weights = 1 << np.arange(_SIGNATURE_BITS)
        return pd.Series(
            list(
                np.column_stack(
                    [(points @ plane > 0) @ bit_weights for plane in planes]
                )
            )
        )

    signatures_df = vectors.select(
        "*",
        lit(1).alias("one"),
        posexplode(compute_signatures("vector")).alias("ordering", "signature"),
    )
    sort_cols = ["signature", "coin_id"]
    ranked_df = with_exclusive_prefix_sum(
        signatures_df, ["ordering"], sort_cols, "one", "position", store
    )
    block_index_expr = f"position * {n_blocks} DIV {count}"
    return ranked_df.selectExpr(
        "coin_id", "vector", f"concat(ordering, '/', {block_index_expr}) AS block"
    )


def _search_blocks(blocks: DataFrame, neighbours: int) -> DataFrame:
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        return _find_nearest_neighbours(block, block, neighbours)

    return blocks.groupBy("block").applyInPandas(search_block, _PAIRS_SCHEMA)


def _find_exact_neighbours(
    sample_pdf: pd.DataFrame, vectors: DataFrame, neighbours: int
) -> DataFrame:
    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _find_nearest_neighbours(sample_pdf, batch, neighbours)

    return _best(vectors.mapInPandas(search_batches, _PAIRS_SCHEMA), neighbours)


def _find_nearest_neighbours(
    seekers: pd.DataFrame, others: pd.DataFrame, neighbours: int
) -> pd.DataFrame:
    """Return the nearest neighbours in ``others`` for each query vector in ``seekers``.

    Self-matches are excluded, and ties are broken by ascending ``coin_id``.
    """
    others = others.sort_values("coin_id")
    scores = (np.stack(seekers["vector"]) @ np.stack(others["vector"]).T).clip(-1, 1)
    rows = np.arange(len(seekers))
    self_indices = pd.Index(others["coin_id"]).get_indexer(seekers["coin_id"])
    scores[rows[self_indices >= 0], self_indices[self_indices >= 0]] = -np.inf

    top_indices, top_scores = [], []
    for _ in range(neighbours):
        top_indices.append(scores.argmax(axis=1))
        top_scores.append(scores[rows, top_indices[-1]])
        scores[rows, top_indices[-1]] = -np.inf
    pairs = pd.DataFrame(
        {
            "coin_id": np.tile(seekers["coin_id"].to_numpy(), neighbours),
            "similar_coin_id": others["coin_id"].to_numpy()[
                np.concatenate(top_indices)
            ],
            "correlation": np.concatenate(top_scores),
        }
    )
    return pairs[np.isfinite(pairs["correlation"])]


def _best(pairs: DataFrame, neighbours: int) -> DataFrame:
    rank_window = Window.partitionBy("coin_id").orderBy(
        desc("correlation"), "similar_coin_id"
    )
    return (
        pairs.repartition("coin_id")
        .groupBy("coin_id", "similar_coin_id")
        .agg(F.max("correlation").alias("correlation"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= neighbours)
        .select("coin_id", "similar_coin_id", "place", "correlation")
    )


def _mean_correlations(pairs: DataFrame) -> pd.Series:
    return pd.Series(dict(pairs.groupBy("coin_id").avg("correlation").collect()))
