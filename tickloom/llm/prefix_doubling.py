"""Distributed prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

Each suffix has a rank that identifies its first ``span`` symbols. Spark sorts the suffixes by the
pair of their own rank and the rank ``span`` positions ahead, and each run of equal pairs gets a new
rank that covers twice as many symbols. A suffix is discarded as soon as its rank is unique, and is
finalized when another doubling would exceed its length threshold.

Sorts use range partitioning with the position as the last key to avoid skew: a pair that makes up
a third of the rows is spread over a third of the tasks. Each iteration is materialized to truncate
lineage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead, lit

from tickloom.llm.arrays import run_start_mask, hash_spans
from tickloom.operators.rows import union_all
from tickloom.sources.scratch import Materializer

_RANKED_SCHEMA = "origin BIGINT, place INT, reach INT, rank BIGINT"


def find_shared_prefixes(strings: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the suffixes whose prefix may also occur elsewhere, with their ``span`` and ``rank``.

    Each input row has a base offset (``origin``), its ``symbols``, and ``reaches``: the length
    threshold, in symbols, of the suffix at each position (``place``). ``origin + place`` must be
    unique and non-negative, and ``place + reach`` must be non-decreasing within a string. ``span``
    is the largest power of two that does not exceed the reach, and is at least two. Suffixes with
    equal span and rank share a prefix of that many symbols.

    The result includes a few unique suffixes, at most two per sorted batch.
    """
    # Symbols serve as the initial ranks, so the first pairs are read directly from each row.
    pairs = (
        strings.selectExpr("*", "posexplode_outer(reaches) AS (place, reach)")
        .filter("reach >= 2")
        .withColumns(
            {"left": expr("symbols[place]"), "right": expr("symbols[place + 1]")}
        )
    )
    span, results = 2, []
    while True:
        ranked = materializer(_rerank(pairs))
        finalized = ranked.filter(col("reach") < 2 * span)
        results.append(
            finalized.select("origin", "place", lit(span).alias("span"), "rank")
        )
        if ranked.filter(col("reach") >= 2 * span).isEmpty():
            return union_all(results)
        pairs = _pair_ranks(ranked, span)
        span *= 2


def _pair_ranks(ranked: DataFrame, span: int) -> DataFrame:
    """Pair each rank with the rank ``span`` positions ahead.

    A suffix is dropped if any suffix up to that position has already been dropped.
    """
    origin_window = Window.partitionBy("origin").orderBy("place")
    return ranked.withColumns(
        {
            "left": col("rank"),
            "right": lead("rank", span).over(origin_window),
            "unbroken": lead("place", span).over(origin_window) == col("place") + span,
        }
    ).filter(col("unbroken") & (col("reach") >= 2 * span))


def _rerank(pairs: DataFrame) -> DataFrame:
    partition_keys = ["left", "right", "origin", "place"]
    partitioned = pairs.select(*partition_keys, "reach").repartitionByRange(
        *partition_keys
    )
    return partitioned.sortWithinPartitions("left", "right").mapInArrow(
        _rank_runs, _RANKED_SCHEMA
    )


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank each run of equal pairs by its first position in the corpus, and drop singleton runs.

    The first and last runs of a batch may continue in other batches and tasks. They are always kept
    and ranked by a negative hash of their pair, so all tasks agree without coordination.
    """
    for batch in batches:
        left = batch["left"].to_numpy()
        right = batch["right"].to_numpy()
        starts = np.flatnonzero(run_start_mask(left, right))
        run_lengths = np.diff(starts, append=len(left))
        ranks = np.minimum.reduceat(
            batch["origin"].to_numpy() + batch["place"].to_numpy(), starts
        )
        keep_mask = run_lengths > 1
        edges = [0, -1]
        edge_pairs = np.column_stack([left[edges], right[edges]])
        ranks[edges] = hash_spans(
            edge_pairs, np.array([0, 16]), np.array([16, 32])
        ) | -(2**63)
        keep_mask[edges] = True
        ranked = batch.select(["origin", "place", "reach"])
        ranked = ranked.append_column("rank", pa.array(np.repeat(ranks, run_lengths)))
        yield ranked.filter(np.repeat(keep_mask, run_lengths))
