"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are the term frequencies of words, word stems and
punctuation, plus the probabilities of all preceding categories. Training uses out-of-fold
probabilities, so later models weight earlier ones by how well they perform on unseen text.

Frequencies are square-root scaled, so a long text dilutes an abusive passage only slowly.

Spark draws a bounded sample of labelled documents and computes their features, the chain is fitted
on that sample, and all documents are scored in one pass without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, broadcast, col, lit, xxhash64

from tickloom.llm.arrays import (
    as_buffer,
    to_list_array,
    to_struct_array,
    owners,
    run_start_mask,
    hash_spans,
)
from tickloom.llm.documents import document_key
from tickloom.llm.logistic import LinearModel, SparseRows, fit_logistic
from tickloom.llm.sharing import broadcast_model
from tickloom.llm.texts import NOT_ALPHANUMERIC, apply_text_udf, split_words
from tickloom.sources.scratch import workspace

SAMPLE_ROWS = 10_000
SAMPLE_FEATURES = 4_000_000
FOLDS = 5
MAX_PROBABILITY = 0.5

_STEM_BYTES = 5
# Rates are per 100 words. Word counts are padded so that one occurrence never gives a high rate.
_PADDING_WORDS = 50
_MAX_RATE = 4.0
_NOT_PUNCTUATION = bytes(
    byte for byte in range(256) if chr(byte) not in string.punctuation
)
_FEATURES_SCHEMA = "STRUCT<hashes ARRAY<BIGINT>, rates ARRAY<FLOAT>>"


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, over the features identified by the sorted ``hashes``."""

    categories: tuple[str, ...]
    hashes: np.ndarray
    models: tuple[LinearModel, ...]
    # Out-of-fold accuracy on the training sample, per category.
    accuracy: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        sample_rows: int = SAMPLE_ROWS,
        sample_features: int = SAMPLE_FEATURES,
        n_folds: int = FOLDS,
    ) -> "ClassifierChain":
        """Fit the chain in category order. ``labels`` has ``doc_id`` and a 0/1 column per category.

        Sampling is hash-based and limited to ``sample_rows`` whole documents and
        ``sample_features`` features in total, which bounds both memory use and model size.
        Documents that exceed a tenth of the feature budget are excluded so that they cannot
        dominate the sample.

        Conflicting duplicate labels resolve to positive, and a null label excludes the row from
        that category only. Null ids match nothing, and rows are deduplicated. Identical texts are
        assigned to the same fold. A category with no labels gets probability 0.5.
        """
        if not categories or n_folds < 2:
            raise ValueError("a chain needs a category and two folds")
        features, hashes, sample_columns = _sample_to_arrays(
            _sample_labeled_docs(docs, labels, categories, sample_rows, sample_features)
        )
        pa.default_memory_pool().release_unused()
        fold_ids = sample_columns["text_hash"] % n_folds

        chain_features = np.ones((len(fold_ids), 1))
        models = []
        accuracy = []
        for index in range(len(categories)):
            label = sample_columns[f"label_{index}"]
            target = label > 0
            has_label = label >= 0
            oof_probabilities = np.zeros(len(fold_ids))
            for held_out in (fold_ids == fold for fold in range(n_folds)):
                model = fit_logistic(
                    features, chain_features, target, has_label & ~held_out
                )
                oof_probabilities[held_out] = model.probabilities(
                    features, chain_features
                )[held_out]
            models.append(fit_logistic(features, chain_features, target, has_label))
            is_correct = (oof_probabilities > MAX_PROBABILITY) == target
            accuracy.append(
                float(is_correct[has_label].sum() / max(has_label.sum(), 1))
            )
            chain_features = np.column_stack([chain_features, oof_probabilities])

        active_features = np.flatnonzero(
            np.any([model.sparse for model in models], axis=0)
        )
        active_features = active_features[np.argsort(hashes[active_features])]
        pruned = tuple(
            LinearModel(model.sparse[active_features], model.dense) for model in models
        )
        return cls(tuple(categories), hashes[active_features], pruned, tuple(accuracy))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        return _run_classifier_chain(self.hashes, self.models, texts)


def predict_category_probabilities(
    docs: DataFrame, chain: ClassifierChain
) -> DataFrame:
    """Score each row, returning ``doc_id`` and a ``p_<category>`` column per category.

    Null and empty texts have no features and are scored from the models' intercepts. Long texts are
    not truncated. Duplicate rows and null ids are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    return docs.select(
        "doc_id", _build_prediction_column(docs, chain).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected: Sequence[str],
    max_probability: float = MAX_PROBABILITY,
) -> DataFrame:
    """Drop rows where any ``rejected`` category exceeds ``max_probability``, keeping all columns.

    Rows exactly at the threshold are kept. Each row is scored independently, and edge cases are
    handled as in ``predict_category_probabilities``.
    """
    predictions = _build_prediction_column(docs, chain)
    highest_probability = array_max(
        array(*(predictions[f"p_{category}"] for category in rejected), lit(0.0))
    )
    return docs.filter(highest_probability <= max_probability)


def _build_prediction_column(docs: DataFrame, chain: ClassifierChain) -> Column:
    fields = ", ".join(f"`p_{category}` DOUBLE" for category in chain.categories)
    shared = broadcast_model(docs.sparkSession, (chain.hashes, chain.models))
    return apply_text_udf(
        docs, partial(_predict_chunk, chain.categories, shared), f"STRUCT<{fields}>"
    )


def _predict_chunk(
    categories: Sequence[str], shared: Broadcast, texts: pa.Array
) -> pa.Array:
    columns = zip(categories, _run_classifier_chain(*shared.value, texts).T)
    return to_struct_array(**{f"p_{category}": column for category, column in columns})


def _run_classifier_chain(
    model_hashes: np.ndarray, models: Sequence[LinearModel], texts: pa.Array
) -> np.ndarray:
    features, hashes = _extract_features(texts)
    model_columns = np.searchsorted(model_hashes, hashes)
    in_model = (np.searchsorted(model_hashes, hashes, "right") > model_columns)[
        features.column
    ]
    entries = (
        features.row[in_model],
        model_columns[features.column[in_model]],
        features.value[in_model],
    )
    features = SparseRows(*entries, len(texts), len(model_hashes))
    chain_features = np.ones((len(texts), 1))
    for model in models:
        chain_features = np.column_stack(
            [chain_features, model.probabilities(features, chain_features)]
        )
    return chain_features[:, 1:]


def _sample_labeled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_features: int,
) -> pa.Table:
    """Sample labelled documents by hash and return their text hashes, features and labels."""
    label_columns = {
        f"label_{index}": col(name) for index, name in enumerate(categories)
    }
    label_aggs = [
        F.max(label.cast("int")).alias(name) for name, label in label_columns.items()
    ]
    matched_labels = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with_features = sampled_docs.select(
        xxhash64(document_key()).alias("draw"),
        xxhash64("text").alias("text_hash"),
        *sampled_labels.columns[1:],
        apply_text_udf(sampled_docs, _extract_feature_lists, _FEATURES_SCHEMA).alias(
            "features"
        ),
    )
    with workspace(docs.sparkSession, "toxicity") as store:
        sample = store(with_features.dropDuplicates(["draw"]))
        sample = sample.select("*", "features.*").drop("features")
        sample = sample.filter(F.size("rates") <= max_features // 10)
        sizes = (
            sample.select("draw", F.size("rates"))
            .orderBy("draw")
            .limit(max_rows)
            .collect()
        )
        n_selected = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_features, "right"
        )
        within_budget = (
            col("draw") <= sizes[n_selected - 1].draw if n_selected else lit(False)
        )
        return sample.filter(within_budget).orderBy("draw").toArrow()


def _sample_to_arrays(
    sample: pa.Table,
) -> tuple[SparseRows, np.ndarray, dict[str, np.ndarray]]:
    """Return the sparse feature matrix, its column hashes and the other columns (nulls as -1)."""
    hashes = pc.list_flatten(sample["hashes"])
    distinct_hashes = pc.unique(hashes)
    sizes = pc.list_value_length(sample["hashes"]).to_numpy()
    features = SparseRows(
        np.repeat(np.arange(len(sample), dtype=np.int32), sizes),
        pc.index_in(hashes, distinct_hashes).to_numpy(),
        pc.list_flatten(sample["rates"]).to_numpy(),
        len(sample),
        len(distinct_hashes),
    )
    metadata = sample.drop_columns(["hashes", "rates"])
    sample_columns = {
        name: np.array(metadata[name].fill_null(-1)) for name in metadata.column_names
    }
    return features, np.array(distinct_hashes), sample_columns


def _extract_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return square-root scaled word, stem and punctuation frequencies, and each column's hash."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    punct = split_words(texts, _NOT_PUNCTUATION)
    (word_codes, vocabulary), (punct_codes, punct_vocabulary) = (
        words.encoded(),
        punct.encoded(),
    )
    data, offsets = as_buffer(pa.concat_arrays([vocabulary, punct_vocabulary]))
    starts, stops = offsets[:-1], offsets[1:]
    stem_hashes = ~hash_spans(data, starts, np.minimum(starts + _STEM_BYTES, stops))
    hashes, columns = np.unique(
        [hash_spans(data, starts, stops), stem_hashes], return_inverse=True
    )
    columns = columns.reshape(2, -1)
    n_columns = max(len(hashes), 1)

    word_indices = columns[:, word_codes] + owners(words.bounds) * n_columns
    punct_indices = (
        columns[0, len(vocabulary) + punct_codes] + owners(punct.bounds) * n_columns
    )
    flat_indices = np.sort(np.concatenate([word_indices.ravel(), punct_indices]))
    run_starts = np.flatnonzero(run_start_mask(flat_indices))
    row, column = np.divmod(flat_indices[run_starts], n_columns)
    rate_scale = 100 / (np.diff(words.bounds) + _PADDING_WORDS)
    rate = np.minimum(
        np.diff(run_starts, append=len(flat_indices)) * rate_scale[row], _MAX_RATE
    )
    return (
        SparseRows(
            row, column, np.sqrt(rate, dtype=np.float32), len(texts), len(hashes)
        ),
        hashes,
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, hashes = _extract_features(texts)
    offsets = np.searchsorted(features.row, np.arange(len(texts) + 1))
    return to_struct_array(
        hashes=to_list_array(hashes[features.column], offsets),
        rates=to_list_array(features.value, offsets),
    )
