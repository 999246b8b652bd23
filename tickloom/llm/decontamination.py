"""Detect and remove training documents that overlap with a benchmark, using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. This finds all exact matches, with their lengths and
positions, without shuffling the corpus. The benchmark is broadcast in size-limited blocks, one at
a time.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr, struct

from tickloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    concat_ranges,
    run_start_mask,
)
from tickloom.llm.documents import (
    document_key,
    broadcast_if_small,
    join_on_document_key,
)
from tickloom.llm.suffix_array import CodedTexts, Matches, SuffixArray
from tickloom.llm.texts import (
    NOT_ALPHANUMERIC,
    map_in_chunks,
    apply_text_udf,
    split_words,
)
from tickloom.operators.rows import union_all
from tickloom.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_ROW_BYTES = 32
_MATCH_SCHEMA = "length BIGINT, item_id STRING, item_word BIGINT, doc_word BIGINT"
_SEARCH_RESULT_TYPE = f"STRUCT<n_words BIGINT, hits ARRAY<BIGINT>, item_ids ARRAY<STRING>, longest STRUCT<{_MATCH_SCHEMA}>>"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an
    entire shorter item. Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` as
    sorted strings, ``contaminated`` (a nonzero hit rate of at least ``min_hit_percent``), and
    ``longest_match`` (its length, item and start position in both texts, or null without a hit).

    In both inputs, null and empty texts have no words, long texts are not truncated, and rows are
    deduplicated by id and text. A null ``doc_id`` is treated like any other id. An item with a null
    id produces hits but is omitted from ``item_ids``. Other columns are ignored. An empty benchmark
    produces no hits, and an empty corpus produces no rows.
    """
    results_df = _flag_contaminated(docs, benchmark, window, min_hit_percent)
    return results_df.select("key.doc_id", *results_df.columns[1:])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` flags, preserving all columns."""
    contaminated_df = _flag_contaminated(
        docs, benchmark, window, min_hit_percent
    ).filter("contaminated")
    contaminated_df = materialize(contaminated_df.select("key"), "contaminated")
    return join_on_document_key(docs, broadcast_if_small(contaminated_df), "left_anti")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 1
) -> DataFrame:
    """Find the longest exact corpus match of at least ``min_words`` words for each item suffix.

    Returns ``item_id``, ``item_word``, ``length``, ``doc_id`` and ``doc_word``. Ties are broken by
    smallest id (nulls first), then by earliest position. Null, empty and duplicate rows are handled
    as in ``detect_contamination``.
    """
    texts_df = docs.select("doc_id", col("text").cast("binary"))
    schema = (
        f"{_MATCH_SCHEMA}, doc_id {texts_df.schema['doc_id'].dataType.simpleString()}"
    )

    def search_block(block: Broadcast) -> DataFrame:
        search_shards = partial(_find_longest_per_shard, block, min_words)
        matches_df = map_in_chunks(texts_df, search_shards, schema, SHARD_BYTES)
        sort_key = struct((-col("length")).alias("shortness"), "doc_id", "doc_word")
        return matches_df.groupBy("item_id", "item_word").agg(
            F.min(sort_key).alias("best")
        )

    matches_by_suffix = _search_benchmark_blocks(benchmark, search_block).groupBy(
        "item_id", "item_word"
    )
    return matches_by_suffix.agg(F.min("best").alias("best")).selectExpr(
        "item_id",
        "item_word",
        "-best.shortness AS length",
        "best.doc_id",
        "best.doc_word",
    )


def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int, min_hit_percent: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs a word")

    def search_block(block: Broadcast) -> DataFrame:
        result_col = apply_text_udf(
            docs,
            partial(_search_shard, block, window),
            _SEARCH_RESULT_TYPE,
            SHARD_BYTES,
        )
        keyed_df = docs.select(document_key().alias("key"), result_col.alias("found"))
        return keyed_df.select("key", "found.*")

    # Duplicate rows have identical results, so each set has at most one entry per benchmark block.
    results_df = (
        _search_benchmark_blocks(benchmark, search_block)
        .groupBy("key")
        .agg(
            expr("max(n_words) AS n_words"),
            expr("bigint(size(array_distinct(flatten(collect_set(hits))))) AS n_hit"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
            expr("array_max(collect_set(longest)) AS longest_match"),
        )
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    non_null_ids = array_compact("item_ids")
    return results_df.withColumns(
        {"item_ids": non_null_ids, "contaminated": is_contaminated}
    )


def _search_benchmark_blocks(
    benchmark: DataFrame, search_block: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Search each block and union the materialized results. Executors hold one block at a time."""
    results = []
    for rows in _blocks(benchmark):
        items = _encode_texts(pa.array([text for _, text in rows], pa.large_binary()))
        item_ids = pa.array([item_id for item_id, _ in rows], pa.string())
        block = benchmark.sparkSession.sparkContext.broadcast((item_ids, *items))
        results.append(materialize(search_block(block), "benchmark-matches"))
        block.destroy()
    return union_all(results)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield whole items in blocks of at most ``BLOCK_BYTES``; a larger item gets its own block."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    block, size_bytes = [], 0
    for item_id, text in items_df.filter("text IS NOT NULL").toLocalIterator():
        if block and size_bytes + len(text) > BLOCK_BYTES:
            yield block
            block, size_bytes = [], 0
        block.append((item_id, bytes(text)))
        size_bytes += len(text) + _ROW_BYTES
    yield block


def _encode_texts(texts: pa.Array) -> CodedTexts:
    words = split_words(texts, NOT_ALPHANUMERIC)
    return CodedTexts(*words.encoded(), words.bounds)


def _unpack_block(block: Broadcast) -> tuple[pa.Array, CodedTexts]:
    item_ids, *items = block.value
    return item_ids, CodedTexts(*items)


def _search_shard(block: Broadcast, window: int, texts: pa.Array) -> pa.Array:
    (item_ids, items), shard = _unpack_block(block), _encode_texts(texts)
    index = SuffixArray(shard)
    matches = _find_matching_windows(index, items, window)
    # Deduplicate the matched windows into distinct n-grams, with ids ordered by ascending length.
    ngram_keys = matches.length * len(shard.codes) + matches.low
    _, first_indices, match_ngram_ids = np.unique(
        ngram_keys, return_index=True, return_inverse=True
    )
    ngrams = matches.only(first_indices)
    ngram_ids = np.repeat(np.arange(len(first_indices)), ngrams.high - ngrams.low)
    ngram_starts = index.starts(concat_ranges(ngrams.low, ngrams.high - ngrams.low))
    text_indices, item_indices = _find_text_item_pairs(
        ngram_ids,
        shard.text_of(ngram_starts),
        match_ngram_ids,
        items.text_of(matches.query),
    )

    # For each word in the shard, find the longest match starting there and its benchmark position.
    longest_ngram_ids = np.full(len(shard.codes), -1)
    np.maximum.at(longest_ngram_ids, ngram_starts, ngram_ids)
    lengths = np.append(ngrams.length, 0)[longest_ngram_ids]
    item_starts = np.append(ngrams.query, 0)[longest_ngram_ids]
    positions = np.arange(len(lengths))
    hit_positions = np.flatnonzero(
        np.maximum.accumulate(positions + lengths) > positions
    )
    for starts, long_lengths, long_item_starts in _find_long_matches(
        shard, hit_positions, items, distinct(item_indices), window
    ):
        lengths[starts], item_starts[starts] = long_lengths, long_item_starts

    starts = np.flatnonzero(lengths)
    starts = starts[np.lexsort((-lengths[starts], shard.text_of(starts)))]
    best_starts = starts[run_start_mask(shard.text_of(starts))]
    longest_matches = to_struct_array(
        length=lengths[best_starts],
        item_id=item_ids.take(items.text_of(item_starts[best_starts])),
        item_word=items.place_of(item_starts[best_starts]),
        doc_word=shard.place_of(best_starts),
    )
    best_offsets = np.searchsorted(best_starts, shard.bounds)
    return to_struct_array(
        n_words=np.diff(shard.bounds),
        hits=to_list_array(
            shard.place_of(hit_positions), np.searchsorted(hit_positions, shard.bounds)
        ),
        item_ids=to_list_array(
            item_ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        ),
        longest=longest_matches.take(
            pa.array(best_offsets[:-1], mask=np.diff(best_offsets) == 0)
        ),
    )


def _find_matching_windows(
    index: SuffixArray, items: CodedTexts, window: int
) -> Matches:
    """Find item suffixes that match for ``window`` words, and shorter items that match in full."""
    hits = [np.zeros((len(Matches._fields), 0), np.int64)]
    item_lengths = np.diff(items.bounds)
    for matches in index.search(items, window):
        required_lengths = np.minimum(
            item_lengths[items.text_of(matches.query)], window
        )
        hits.append(matches.only(np.flatnonzero(matches.length == required_lengths)))
    return Matches(*np.concatenate(hits, axis=1))


def _find_text_item_pairs(
    text_ngrams: np.ndarray,
    texts: np.ndarray,
    item_ngrams: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, item) pairs that share at least one n-gram."""
    text_ngrams, texts = _distinct_pairs(text_ngrams, texts)
    item_ngrams, items = _distinct_pairs(item_ngrams, items)
    low, high = (
        np.searchsorted(text_ngrams, item_ngrams, side) for side in ("left", "right")
    )
    return _distinct_pairs(
        texts[concat_ranges(low, high - low)], np.repeat(items, high - low)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left << 32 | right), 1 << 32)


def _find_long_matches(
    shard: CodedTexts,
    hit_positions: np.ndarray,
    items: CodedTexts,
    matched_items: np.ndarray,
    window: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shard positions, lengths and benchmark positions of matches longer than a window.

    An item's longest match covers only one text in the shard, but each text needs its own longest
    match. The search is therefore reversed: hit passages are looked up in a suffix array of the
    matched items.
    """
    item_positions = concat_ranges(
        items.bounds[matched_items], np.diff(items.bounds)[matched_items]
    )
    index = SuffixArray(items.excerpts(item_positions))
    for matches in index.search(shard.excerpts(hit_positions)):
        long_matches = matches.only(np.flatnonzero(matches.length > window))
        yield hit_positions[long_matches.query], long_matches.length, item_positions[
            index.first_starts(long_matches)
        ]


def _find_longest_per_shard(
    block: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, items = _unpack_block(block)
    for batch in batches:
        docs = batch.sort_by("doc_id", null_placement="at_start")
        shard = _encode_texts(docs["text"])
        index = SuffixArray(shard)
        for matches in index.search(items):
            long_matches = matches.only(np.flatnonzero(matches.length >= min_words))
            first_starts = index.first_starts(long_matches)
            yield pa.record_batch(
                {
                    "length": long_matches.length,
                    "item_id": item_ids.take(items.text_of(long_matches.query)),
                    "item_word": items.place_of(long_matches.query),
                    "doc_word": shard.place_of(first_starts),
                    "doc_id": docs["doc_id"].take(shard.text_of(first_starts)),
                }
            )
