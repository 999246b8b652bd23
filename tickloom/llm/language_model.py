"""Score texts with a hashed maximum-entropy language model trained on the corpus.

1. Spark counts all training tokens. The most frequent words each get their own symbol. The rest
   share a fallback symbol, whose probability is split in proportion to their smoothed counts. Like
   the unigram baseline, the model is a distribution over all training words plus one unknown word.
2. Documents are hashed into one shard per training step. In each step, model replicas run gradient
   descent on their own partitions, and Spark averages the weight updates by block.
3. Tasks score their texts in sparse batches (see ``maxent``). Counts for frequent words are
   broadcast, and the remaining counts are looked up with a join.

Tokenization splits on ASCII whitespace, lowercases A-Z, and appends an end token to each text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    pmod,
    xxhash64,
)

from tickloom.llm.arrays import to_list_array, to_struct_array, segment_sums
from tickloom.llm.maxent import (
    FAN_OUT,
    ClassTree,
    Weights,
    run_gradient_descent,
    log_probabilities,
)
from tickloom.llm.sharing import broadcast_model
from tickloom.llm.texts import map_in_chunks, apply_text_udf, split_words
from tickloom.sources.scratch import materialize, workspace

NUM_SYMBOLS = 1 << 16
HASH_BITS = 16
TRAINING_STEPS = 4
# These three limits cap the broadcast size at 16 MB of words and 300 MB of weights.
BROADCAST_WORDS = 1 << 18
BROADCAST_WORD_BYTES = 64
MAX_HASH_BITS = 20

_SMOOTHING = 0.5
# Words below this count are treated as unknown during training.
_MIN_SYMBOL_COUNT = 3
_END_TOKEN = pa.array([b""], pa.large_binary())
_CHUNK_BYTES = 4 << 20
_TOKENS_PER_REPLICA = 3_000_000
_MAX_REPLICAS = 4096
_BLOCK_ROWS = 1024
_UPDATES_SCHEMA = "block INT, rows BINARY, visits BINARY, change BINARY"


class _Vocabulary(NamedTuple):
    """Frequent words by descending count. Each array ends with an out-of-vocabulary (OOV) entry."""

    words: dict[bytes, int]
    symbols: np.ndarray
    base_scores: np.ndarray
    # Log10 probability of each word given its symbol.
    shares: np.ndarray
    tree: ClassTree

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, falling back to the OOV index."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(self.words.get, word_bytes, repeat(len(self.words))), np.int64
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its materialized ``word``/``count`` table and total token count."""

    counts: DataFrame
    n_tokens: int
    vocabulary: Broadcast
    weights: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        symbols: int = NUM_SYMBOLS,
        bits: int = HASH_BITS,
        steps: int = TRAINING_STEPS,
    ) -> "LanguageModel":
        """Train for one epoch. Null, blank and duplicate rows are handled as in ``score``.

        Each feature type has ``2 ** bits`` weight rows. If the input is empty, every word maps to
        the unknown word, which has probability one.
        """
        if not 8 <= bits <= MAX_HASH_BITS:
            raise ValueError(
                f"features must be hashed to between 8 and {MAX_HASH_BITS} bits"
            )
        spark = docs.sparkSession
        texts = docs.select("doc_id", col("text").cast("binary"))
        partial_counts = map_in_chunks(
            texts, _count_tokens, "word BINARY, count BIGINT", _CHUNK_BYTES
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        n_tokens, n_words = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        total_mass = n_tokens + _SMOOTHING * (n_words + 1)
        vocabulary = broadcast_model(spark, _vocabulary(counts, total_mass, symbols))

        weights = Weights.zeros(bits)
        for step in range(steps):
            n_replicas = min(
                n_tokens // (steps * _TOKENS_PER_REPLICA) + 2, _MAX_REPLICAS
            )
            shard = texts.filter(pmod(xxhash64("doc_id", "text"), lit(steps)) == step)
            _train_step(shard.select("text").coalesce(n_replicas), vocabulary, weights)
        return cls(counts, n_tokens, vocabulary, broadcast_model(spark, weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``n_known`` counts the tokens seen in training. Both scores are log10 probabilities of the
        full text: ``base_score`` uses a unigram model with add-0.5 smoothing, and ``score`` uses
        this model.

        A null or blank text is scored as just the end token, and long texts are not truncated.
        Duplicate rows and null IDs are preserved. Other columns are ignored, and empty input
        returns no rows.
        """
        scores_col = apply_text_udf(
            docs,
            partial(_score_chunk, self.vocabulary, self.weights),
            "STRUCT<n_tokens BIGINT, base_score DOUBLE, score DOUBLE, others ARRAY<BINARY>>",
            _CHUNK_BYTES,
        )
        scored = docs.select("doc_id", scores_col.alias("found")).selectExpr(
            "doc_id",
            "found.*",
            "size(found.others) n_others",
            "monotonically_increasing_id() row",
        )
        scored = materialize(scored, "scores")
        # Words outside the broadcast vocabulary were scored as unknown. Correct the scores of
        # those seen in training using their counts.
        corrections = (
            scored.select("row", explode("others").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("count") / _SMOOTHING + 1)).alias("gain"),
            )
        )
        return scored.join(corrections, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_others + coalesce(n_found, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "score + coalesce(gain, 0) AS score",
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the dictionary-encoded tokens, the text boundaries and the token dictionary."""
    words = split_words(texts)
    codes, dictionary = words.encoded()
    codes = np.insert(codes, words.bounds[1:], len(dictionary))
    return (
        codes,
        words.bounds + np.arange(len(words.bounds)),
        pa.concat_arrays([dictionary, _END_TOKEN]),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for codes, _, words in (_tokenize(batch["text"]) for batch in batches):
        yield pa.record_batch(
            {"word": words.cast(pa.binary()), "count": np.bincount(codes)}
        )


def _vocabulary(counts: DataFrame, total_mass: float, symbols: int) -> _Vocabulary:
    short_words = counts.filter(length("word") <= BROADCAST_WORD_BYTES)
    # Compute the count cutoff first so that tasks do not each have to send their local top-k words.
    histogram = sorted(
        short_words.groupBy("count").agg(count("*")).collect(), reverse=True
    )
    cutoff_index = np.searchsorted(
        np.cumsum([n_words for _, n_words in histogram]), BROADCAST_WORDS
    )
    min_count = histogram[cutoff_index][0] if cutoff_index < len(histogram) else 0
    top_words = short_words.filter(col("count") >= min_count).orderBy(
        desc("count"), "word"
    )
    top_words = top_words.limit(BROADCAST_WORDS).toArrow()

    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    smoothed = np.append(top_words["count"].to_numpy(), 0) + _SMOOTHING
    n_dedicated = min(symbols - 1, int((smoothed > _MIN_SYMBOL_COUNT).sum()))
    symbol_ids = np.minimum(np.arange(len(smoothed)), n_dedicated)
    masses = np.append(
        smoothed[:n_dedicated], total_mass - smoothed[:n_dedicated].sum()
    )
    # Words with a common prefix tend to share a language and type, so they form predictable classes.
    tree = ClassTree.build(
        masses,
        np.append(pc.sort_indices(words[:n_dedicated]).cast("int64"), n_dedicated),
    )
    log_shares = np.log10(smoothed / masses[symbol_ids])
    word_to_id = {word: word_id for word_id, word in enumerate(words.to_pylist())}
    return _Vocabulary(
        word_to_id,
        symbol_ids,
        np.log10(smoothed) - math.log10(total_mass),
        log_shares,
        tree,
    )


def _train_step(texts: DataFrame, vocabulary: Broadcast, weights: Weights) -> None:
    """Train one replica per partition and apply the averaged updates to ``weights`` in place."""
    initial_weights = broadcast_model(texts.sparkSession, weights)
    train_partition = partial(_train_replica, vocabulary, initial_weights)
    updates = map_in_chunks(texts, train_partition, _UPDATES_SCHEMA, _CHUNK_BYTES)
    averaged = updates.repartition("block").mapInArrow(
        partial(_average_updates, len(weights.rows)), _UPDATES_SCHEMA
    )
    with workspace(texts.sparkSession, "gradients") as store:
        for rows, visits, change in _unpack_updates(
            store(averaged).toArrow().to_batches()
        ):
            weights.rows[rows] += change
            weights.visits[rows] += visits
    initial_weights.destroy()


def _train_replica(
    vocabulary: Broadcast, start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab = vocabulary.value
    local_weights = start.value.working_copy()
    for codes, bounds, words in (_tokenize(batch["text"]) for batch in batches):
        run_gradient_descent(
            vocab.tree,
            local_weights,
            vocab.symbols[vocab.numbers(words)][codes],
            bounds,
        )
    yield from _pack_updates(
        local_weights.visits - start.value.visits, local_weights.rows - start.value.rows
    )


def _average_updates(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average the updates to each weight row, weighted by each replica's visit count."""
    total_visits = np.zeros(size, np.int64)
    weighted_updates = np.zeros((size, FAN_OUT))
    for rows, visits, change in _unpack_updates(batches):
        total_visits[rows] += visits
        weighted_updates[rows] += change * visits[:, None]
    visited = np.flatnonzero(total_visits)
    weighted_updates[visited] /= total_visits[visited, None]
    yield from _pack_updates(total_visits, weighted_updates)


def _pack_updates(visits: np.ndarray, change: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize the updates to visited weight rows as one record per block."""
    records = []
    for block, block_visits in enumerate(visits.reshape(-1, _BLOCK_ROWS)):
        if len(rows := np.flatnonzero(block_visits)):
            records.append(
                {
                    "block": np.int32(block),
                    "rows": rows.astype(np.int16).tobytes(),
                    "visits": block_visits[rows].tobytes(),
                    "change": change[block * _BLOCK_ROWS + rows]
                    .astype(np.float16)
                    .tobytes(),
                }
            )
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _unpack_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for block, rows, visits, change in zip(*batch.columns):
            yield (
                np.frombuffer(rows.as_buffer(), np.int16)
                + np.int64(block.as_py() * _BLOCK_ROWS),
                np.frombuffer(visits.as_buffer(), np.int64),
                np.frombuffer(change.as_buffer(), np.float16).reshape(-1, FAN_OUT),
            )


def _score_chunk(
    vocabulary: Broadcast, weights: Broadcast, texts: pa.Array
) -> pa.Array:
    vocab = vocabulary.value
    local_weights = weights.value.working_copy()
    codes, bounds, words = _tokenize(texts)
    word_ids = vocab.numbers(words)[codes]
    symbol_scores = log_probabilities(
        vocab.tree, local_weights, vocab.symbols[word_ids], bounds
    )
    oov_positions = np.flatnonzero(word_ids == len(vocab.words))
    oov_words = words.take(codes[oov_positions]).cast(pa.binary())
    return to_struct_array(
        n_tokens=np.diff(bounds),
        base_score=segment_sums(vocab.base_scores[word_ids], bounds, np.float64),
        score=segment_sums(symbol_scores + vocab.shares[word_ids], bounds, np.float64),
        others=to_list_array(oov_words, np.searchsorted(oov_positions, bounds)),
    )
