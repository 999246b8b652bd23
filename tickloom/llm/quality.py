"""Quality filtering by heuristic rules and similarity to trusted text, using only Spark built-ins.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on the
trusted texts and one on the raw corpus, and a document's score is its mean log-likelihood ratio
per n-gram (Xie et al., 2023). Fitting shuffles one row per bucket and task, and scoring is a
projection. Case is preserved and punctuation is tokenized, since both signal low-quality text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

NUM_BUCKETS = 16_384
# The weights are embedded in the query plan, so their number is capped.
MAX_BUCKETS = 1 << 17
PSEUDO_COUNT = 5.0
# Drop a document if its n-grams are, on average, over 20% less likely in trusted text. A threshold
# of zero would drop half of a completely clean corpus.
MIN_SCORE = math.log(0.8)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# In Spark regexes, the whitespace and punctuation classes match ASCII only.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_TOKEN_PATTERN = r"[^\p{Punct}\s]+|\p{Punct}+"


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket weights: the natural log of the ratio of trusted to raw probability."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, trusted: DataFrame, raw: DataFrame, n_buckets: int = NUM_BUCKETS
    ) -> "LikelihoodRatio":
        """Fit the weights from all n-grams in the ``text`` column of both DataFrames.

        Raw counts are scaled to the trusted total before smoothing, so a low-count bucket gets a
        weight near zero however much the inputs differ in size. If either input has no n-grams,
        all weights are zero.
        """
        if not 1 <= n_buckets <= MAX_BUCKETS:
            raise ValueError(f"there must be 1 to {MAX_BUCKETS} buckets")
        trusted_counts = _bucket_counts(trusted, n_buckets)
        raw_counts = _bucket_counts(raw, n_buckets)
        if not any(trusted_counts) or not any(raw_counts):
            return cls((0.0,) * n_buckets)
        scale = sum(trusted_counts) / sum(raw_counts)
        ratios = (
            (a + PSEUDO_COUNT) / (b * scale + PSEUDO_COUNT)
            for a, b in zip(trusted_counts, raw_counts)
        )
        return cls(tuple(round(math.log(ratio), 4) for ratio in ratios))

    def score(self, text: Column) -> Column:
        """Return the mean weight of a text's n-grams, or zero if it has none."""
        # Spark constant-folds this into one array; a Python list would cost a JVM call per element.
        weights = split(lit(",".join(map(str, self.weights))), ",").cast(
            "ARRAY<DOUBLE>"
        )

        def add_weight(acc: Column, ngram: Column) -> Column:
            return acc + get(weights, pmod(ngram, lit(len(self.weights))))

        def mean_weight(ngrams: Column) -> Column:
            return aggregate(ngrams, lit(0.0), add_weight) / greatest(
                size(ngrams), lit(1)
            )

        return _evaluate_once(_hashed_ngrams(text), mean_weight)


def assess_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, the rule metrics, ``base_failed``, ``kept`` and ``score`` for each row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words in a ``REPEAT_WINDOW``-word window
    that occurs more than once in the text). A row fails the rules if it has fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent repeated words. A passing row is
    kept if it scores at least ``min_score``, so ties are kept and the result does not depend on row
    order or partitioning.

    Null or blank texts have no words and fail; long texts are not truncated. Duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", inline(array(_quality_assessment(model, min_score))))


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all their columns."""
    return docs.filter(_quality_assessment(model, min_score)["kept"])


def _quality_assessment(model: LikelihoodRatio, min_score: float) -> Column:
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    n_dup_lines = _evaluate_once(
        lines, lambda arr: size(arr) - size(array_distinct(arr))
    )

    def compute_counts(words: Column) -> Column:
        exprs = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in exprs.items())
        )

    def apply_thresholds(metrics: Column) -> Column:
        counts = metrics["counts"]
        score = metrics["score"]
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        fails_rules = (counts["n_words"] < MIN_WORDS) | is_repetitive
        is_kept = ~fails_rules & (score >= min_score)
        assessment = counts.withField("base_failed", fails_rules).withField(
            "kept", is_kept
        )
        return assessment.withField("score", score)

    counts = _evaluate_once(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), compute_counts
    )
    return _evaluate_once(
        struct(counts.alias("counts"), model.score(text).alias("score")),
        apply_thresholds,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    The exact, sort-based check runs only on texts with duplicate window hashes.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1

    def hash_windows(hashes: Column) -> Column:
        def hash_window(first_hash: Column, idx: Column) -> Column:
            return xxhash64(
                first_hash, *(get(hashes, idx + n) for n in range(1, REPEAT_WINDOW))
            )

        return transform(hashes, hash_window)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            return window["words"].isin(
                *(get(sorted_windows, idx + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(starts, idx - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def build_window(start: Column) -> Column:
        window = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(window.alias("words"), start.alias("start"))

    window_hashes = _evaluate_once(
        transform(words, lambda word: xxhash64(word)), hash_windows
    )
    all_distinct = (n_windows < 2) | (
        size(array_distinct(window_hashes)) == size(words)
    )
    sorted_windows = sort_array(transform(sequence(lit(1), n_windows), build_window))
    exact_count = _evaluate_once(
        _evaluate_once(sorted_windows, find_repeated_starts), count_covered_words
    )
    return when(all_distinct, 0).otherwise(exact_count)


def _hashed_ngrams(text: Column) -> Column:
    """Return a text's unigram and bigram hashes, pairing the last token with the end of text."""

    def append_bigrams(hashes: Column) -> Column:
        bigrams = transform(
            hashes, lambda unigram, idx: F.hash(unigram, get(hashes, idx + 1))
        )
        return concat(hashes, bigrams)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return _evaluate_once(
        transform(tokens, lambda token: F.hash(token)), append_bigrams
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    ngrams = docs.select(explode(_hashed_ngrams(col("text"))).alias("gram"))
    counts = dict(ngrams.groupBy(pmod("gram", lit(n_buckets))).count().collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of inlining it into each lambda."""
    return transform(array(value), func)[0]
